SELECT count(DISTINCT customer_email) AS distinct_customers, count(*) AS total_rows,
       count(*) - count(DISTINCT customer_email) AS redundant_rows
FROM wide_orders
