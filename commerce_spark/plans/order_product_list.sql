WITH lines AS (
  SELECT l.order_id, l.item_id, p.name, l.quantity
  FROM (SELECT DISTINCT * FROM order_items) l JOIN products p USING (product_id)
  JOIN shop_orders o ON o.order_id = l.order_id JOIN customers c ON c.customer_id = o.customer_id)
SELECT o.order_id, c.name AS customer, o.status, o.total,
       string_agg(l.name || ' x' || CAST(l.quantity AS VARCHAR), ', ' ORDER BY l.name, l.item_id) AS products
FROM lines l JOIN shop_orders o USING (order_id) JOIN customers c ON c.customer_id = o.customer_id
GROUP BY o.order_id, c.name, o.status, o.total
