SELECT DISTINCT item_id, order_id, product_id, quantity, unit_price, subtotal FROM order_items
