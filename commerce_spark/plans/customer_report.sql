WITH lines AS (
  SELECT l.order_id, l.item_id, p.name, l.quantity
  FROM (SELECT DISTINCT * FROM order_items) l JOIN products p USING (product_id)),
lists AS (
  SELECT order_id, string_agg(name || ' x' || CAST(quantity AS VARCHAR), ', ' ORDER BY name, item_id) AS products
  FROM lines GROUP BY 1)
SELECT o.customer_id, o.order_id, o.ordered_at, o.status, o.total, l.products
FROM shop_orders o JOIN customers c USING (customer_id) LEFT JOIN lists l USING (order_id)
