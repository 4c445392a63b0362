WITH checks AS (
  SELECT 1 AS step, 'products' AS table_name, 'discount' AS column_name, count(*) AS row_count, 0 AS violations FROM products
  UNION ALL SELECT 2, 'shop_orders', 'notes', count(*), 0 FROM shop_orders
  UNION ALL SELECT 3, 'customers', 'phone', count(*), count(*) FILTER (length(phone) > 30) FROM customers
  UNION ALL SELECT 4, 'products', 'name', count(*), count(*) FILTER (name IN (
              SELECT name FROM products GROUP BY name HAVING count(*) > 1)) FROM products)
SELECT *, violations = 0 AS applied FROM checks
