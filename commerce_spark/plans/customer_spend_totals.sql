SELECT c.customer_id, CAST(count(o.order_id) AS BIGINT) AS order_count,
       CAST(coalesce(sum(o.total), 0) AS DECIMAL(20,2)) AS total_spend
FROM customers c LEFT JOIN shop_orders o USING (customer_id)
GROUP BY c.customer_id
