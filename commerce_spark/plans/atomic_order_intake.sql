WITH names AS (SELECT DISTINCT name FROM flat_products WHERE name IS NOT NULL),
slots AS (
  SELECT order_id, product1_name AS name, product1_price AS price, product1_quantity AS quantity FROM wide_orders
  UNION ALL SELECT order_id, product2_name, product2_price, product2_quantity FROM wide_orders
  UNION ALL SELECT order_id, product3_name, product3_price, product3_quantity FROM wide_orders),
per AS (
  SELECT s.order_id,
         bool_or(s.quantity IS NULL OR s.quantity < 1 OR s.price IS NULL OR s.price < 0) AS bad_line,
         bool_or(n.name IS NULL) AS unknown
  FROM slots s LEFT JOIN names n ON n.name = s.name WHERE s.name IS NOT NULL GROUP BY 1),
judged AS (
  SELECT w.order_id,
         CASE WHEN w.customer_email IS NULL OR trim(w.customer_email) = '' THEN 'missing_email'
              WHEN w.customer_name IS NULL OR trim(w.customer_name) = '' THEN 'missing_name'
              WHEN w.customer_address IS NULL OR w.customer_city IS NULL THEN 'missing_address'
              WHEN w.total IS NULL OR w.total < 0 THEN 'bad_total'
              WHEN w.status IS NOT NULL AND lower(trim(w.status)) NOT IN
                   ('pending','processing','shipped','delivered','cancelled') THEN 'bad_status'
              WHEN coalesce(p.bad_line, false) THEN 'bad_line'
              WHEN coalesce(p.unknown, false) THEN 'unknown_product' END AS reason
  FROM wide_orders w LEFT JOIN per p USING (order_id))
SELECT order_id, reason IS NULL AS accepted, reason FROM judged
