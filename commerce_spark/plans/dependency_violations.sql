WITH pairs AS (
  SELECT 'customer_email->' || col AS dependency, customer_email AS lhs_value, val AS rhs
  FROM (SELECT customer_email, 'customer_name' AS col, customer_name AS val FROM wide_orders
        UNION ALL SELECT customer_email, 'customer_phone', customer_phone FROM wide_orders
        UNION ALL SELECT customer_email, 'customer_address', customer_address FROM wide_orders
        UNION ALL SELECT customer_email, 'customer_city', customer_city FROM wide_orders
        UNION ALL SELECT customer_email, 'customer_postal_code', customer_postal_code FROM wide_orders)
  WHERE customer_email IS NOT NULL
  UNION ALL
  SELECT 'product_name->product_price', name, CAST(price AS VARCHAR)
  FROM (SELECT product1_name AS name, product1_price AS price FROM wide_orders
        UNION ALL SELECT product2_name, product2_price FROM wide_orders
        UNION ALL SELECT product3_name, product3_price FROM wide_orders)
  WHERE name IS NOT NULL)
SELECT dependency, lhs_value, count(DISTINCT coalesce(rhs, '<null>')) +
         0 AS distinct_values, count(*) AS rows
FROM pairs GROUP BY 1, 2
HAVING count(DISTINCT coalesce(rhs, '<null>')) > 1
