WITH customers AS (SELECT DISTINCT customer_email FROM wide_orders WHERE customer_email IS NOT NULL),
orders AS (
  SELECT w.* FROM wide_orders w JOIN customers c USING (customer_email)
  WHERE w.total IS NOT NULL AND w.total >= 0
    AND (w.status IS NULL OR lower(trim(w.status)) IN ('pending','processing','shipped','delivered','cancelled'))),
by_name AS (SELECT name, min(product_id) AS product_id FROM flat_products WHERE name IS NOT NULL GROUP BY 1),
slots AS (
  SELECT order_id, 1 AS slot, product1_name AS name, product1_price AS price, product1_quantity AS quantity FROM orders
  UNION ALL SELECT order_id, 2, product2_name, product2_price, product2_quantity FROM orders
  UNION ALL SELECT order_id, 3, product3_name, product3_price, product3_quantity FROM orders)
SELECT s.order_id * 10 + s.slot AS item_id, s.order_id, CAST(s.slot AS INTEGER) AS slot, b.product_id,
       s.quantity, s.price AS unit_price, CAST(s.quantity * s.price AS DECIMAL(10,2)) AS subtotal
FROM slots s JOIN by_name b USING (name)
WHERE s.quantity IS NOT NULL AND s.quantity >= 1 AND s.price IS NOT NULL AND s.price >= 0
