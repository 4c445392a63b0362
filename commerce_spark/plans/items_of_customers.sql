SELECT DISTINCT i.item_id, i.order_id, i.product_id, i.quantity, i.unit_price, i.subtotal
FROM order_items i JOIN shop_orders o USING (order_id) JOIN customers c ON c.customer_id = o.customer_id
WHERE c.email IN ('ventas@orvalle.example')
