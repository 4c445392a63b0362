WITH spend AS (
  SELECT c.customer_id, c.name, CAST(coalesce(sum(o.total), 0) AS DECIMAL(20,2)) AS total_spend
  FROM customers c LEFT JOIN shop_orders o USING (customer_id) GROUP BY 1, 2)
SELECT customer_id, name, total_spend,
       CASE WHEN total_spend >= 1000 THEN 'VIP' WHEN total_spend >= 200 THEN 'Regular'
            ELSE 'New' END AS segment
FROM spend
