WITH counts AS (SELECT order_id, count(DISTINCT item_id) AS n FROM order_items GROUP BY 1)
SELECT o.order_id, c.name AS customer, o.status, o.total, CAST(o.ordered_at AS DATE) AS order_date,
       CAST(coalesce(k.n, 0) AS BIGINT) AS item_count
FROM shop_orders o JOIN customers c USING (customer_id) LEFT JOIN counts k USING (order_id)
WHERE o.status IN ('shipped', 'delivered') AND coalesce(k.n, 0) BETWEEN 2 AND 4
