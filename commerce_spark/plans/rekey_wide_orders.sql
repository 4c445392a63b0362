SELECT order_id, customer_id, CAST(NULL AS BIGINT) AS address_id, ordered_at, total,
       lower(trim(status)) AS status
FROM wide_orders w
JOIN (SELECT customer_email, row_number() OVER (ORDER BY customer_email) AS customer_id
      FROM (SELECT DISTINCT customer_email FROM wide_orders WHERE customer_email IS NOT NULL)) c
  USING (customer_email)
WHERE total IS NOT NULL AND total >= 0
  AND (status IS NULL OR lower(trim(status)) IN ('pending','processing','shipped','delivered','cancelled'))
