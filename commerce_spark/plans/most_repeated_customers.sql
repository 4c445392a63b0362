SELECT CAST(row_number() OVER (ORDER BY n DESC, customer_email ASC NULLS LAST) AS INTEGER) AS rank,
       customer_email, n AS num_orders
FROM (SELECT customer_email, count(*) AS n FROM wide_orders GROUP BY 1)
ORDER BY n DESC, customer_email ASC NULLS LAST LIMIT 10
