WITH customers AS (SELECT DISTINCT customer_email FROM wide_orders WHERE customer_email IS NOT NULL),
orders AS (
  SELECT w.* FROM wide_orders w JOIN customers c USING (customer_email)
  WHERE w.total IS NOT NULL AND w.total >= 0
    AND (w.status IS NULL OR lower(trim(w.status)) IN ('pending','processing','shipped','delivered','cancelled'))),
by_name AS (SELECT name, min(product_id) AS product_id FROM flat_products WHERE name IS NOT NULL GROUP BY 1),
slots AS (
  SELECT order_id, product1_name AS name, product1_price AS price, product1_quantity AS quantity FROM orders
  UNION ALL SELECT order_id, product2_name, product2_price, product2_quantity FROM orders
  UNION ALL SELECT order_id, product3_name, product3_price, product3_quantity FROM orders),
judged AS (
  SELECT s.*, b.product_id IS NOT NULL AND s.quantity IS NOT NULL AND s.quantity >= 1
              AND s.price IS NOT NULL AND s.price >= 0 AS ok
  FROM slots s LEFT JOIN by_name b USING (name) WHERE s.name IS NOT NULL)
SELECT (SELECT count(*) FROM wide_orders) AS source_orders,
       (SELECT CAST(coalesce(sum(total), 0) AS DECIMAL(20,2)) FROM wide_orders) AS source_revenue,
       (SELECT count(*) FROM orders) AS migrated_orders,
       (SELECT CAST(coalesce(sum(total), 0) AS DECIMAL(20,2)) FROM orders) AS migrated_revenue,
       (SELECT count(*) FROM wide_orders) - (SELECT count(*) FROM orders) AS rejected_orders,
       (SELECT count(product1_name) + count(product2_name) + count(product3_name) FROM wide_orders) AS source_slots,
       (SELECT count(*) FILTER (WHERE ok) FROM judged) AS migrated_lines,
       (SELECT count(*) FILTER (WHERE NOT ok) FROM judged) AS rejected_slots
