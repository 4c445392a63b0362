WITH r AS (SELECT DISTINCT * FROM shop_requests),
adds AS (
  SELECT product_id, -CAST(quantity AS BIGINT) AS d FROM r
  WHERE kind = 'add_item' AND quantity >= 1 AND product_id IN (SELECT product_id FROM products)),
removes AS (
  SELECT l.product_id, CAST(l.quantity AS BIGINT) AS d
  FROM (SELECT DISTINCT item_id FROM r WHERE kind = 'remove_item' AND item_id IS NOT NULL) x
  JOIN (SELECT DISTINCT * FROM order_items) l USING (item_id)
  WHERE l.product_id IN (SELECT product_id FROM products)),
d AS (SELECT product_id, sum(d) AS d FROM (SELECT * FROM adds UNION ALL SELECT * FROM removes) GROUP BY 1)
SELECT p.product_id, CAST(p.stock + d.d AS BIGINT) AS level FROM d JOIN products p USING (product_id)
