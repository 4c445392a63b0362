WITH lines AS (SELECT DISTINCT * FROM order_items)
SELECT p.product_id, p.name, count(*) AS num_sales, CAST(sum(l.quantity) AS BIGINT) AS total_units
FROM lines l JOIN shop_orders o USING (order_id) JOIN products p USING (product_id)
WHERE o.ordered_at > TIMESTAMP '2027-01-01 00:00:00' - INTERVAL 30 DAY
GROUP BY 1, 2 HAVING count(*) > 10
