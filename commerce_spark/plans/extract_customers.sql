WITH firsts AS (
  SELECT customer_email AS email, customer_name AS name, customer_phone AS phone,
         row_number() OVER (PARTITION BY customer_email
                            ORDER BY ordered_at ASC NULLS LAST, order_id) AS rn
  FROM wide_orders WHERE customer_email IS NOT NULL)
SELECT CAST(row_number() OVER (ORDER BY email) AS BIGINT) AS customer_id, name, email, phone
FROM firsts WHERE rn = 1
