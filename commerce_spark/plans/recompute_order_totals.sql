WITH sums AS (SELECT order_id, sum(subtotal) AS s FROM (SELECT DISTINCT * FROM order_items) GROUP BY 1)
SELECT o.order_id, o.total AS old_total, CAST(coalesce(s.s, 0) AS DECIMAL(20,2)) AS new_total,
       CAST(coalesce(s.s, 0) AS DECIMAL(20,2)) <> o.total AS changed
FROM shop_orders o LEFT JOIN sums s USING (order_id)
