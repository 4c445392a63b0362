SELECT l.item_id, l.order_id, c.name AS customer, p.name AS product, l.quantity, l.unit_price, l.subtotal
FROM (SELECT DISTINCT * FROM order_items) l JOIN shop_orders o USING (order_id)
JOIN customers c ON c.customer_id = o.customer_id JOIN products p ON p.product_id = l.product_id
