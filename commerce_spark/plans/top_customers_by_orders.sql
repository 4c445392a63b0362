SELECT CAST(row_number() OVER (ORDER BY n DESC, customer_id) AS INTEGER) AS rank,
       customer_id, name, n AS order_count
FROM (SELECT o.customer_id, c.name, count(*) AS n
      FROM shop_orders o JOIN customers c USING (customer_id) GROUP BY 1, 2)
ORDER BY n DESC, customer_id LIMIT 10
