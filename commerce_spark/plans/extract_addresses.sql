WITH customers AS (
  SELECT customer_email, row_number() OVER (ORDER BY customer_email) AS customer_id
  FROM (SELECT DISTINCT customer_email FROM wide_orders WHERE customer_email IS NOT NULL)),
used AS (
  SELECT DISTINCT c.customer_id, w.customer_address AS street, w.customer_city AS city,
         w.customer_postal_code AS postal_code
  FROM wide_orders w JOIN customers c USING (customer_email)
  WHERE w.customer_address IS NOT NULL AND w.customer_city IS NOT NULL)
SELECT CAST(row_number() OVER (ORDER BY customer_id, street, city, postal_code NULLS FIRST) AS BIGINT) AS address_id,
       CAST(customer_id AS BIGINT) AS customer_id, street, city, postal_code, true AS is_primary
FROM used
