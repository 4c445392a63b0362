SELECT customer_email, count(*) AS rows, count(DISTINCT customer_name) AS names,
       count(DISTINCT customer_phone) AS phones, count(DISTINCT customer_address) AS addresses,
       bool_and(coalesce(lower(trim(status)) = 'cancelled', false)) AS erased_by_delete
FROM wide_orders WHERE customer_email IS NOT NULL GROUP BY 1
