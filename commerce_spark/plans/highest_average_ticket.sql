WITH per AS (SELECT customer_id, count(total) AS n, CAST(sum(total) * 100 AS HUGEINT) AS c
             FROM shop_orders GROUP BY 1),
avg AS (SELECT customer_id, CAST(sign(c) * ((2 * abs(c) + n) // (2 * n)) / 100 AS DECIMAL(12,2)) AS avg_ticket
        FROM per WHERE n > 0)
SELECT c.customer_id, c.name, a.avg_ticket FROM customers c JOIN avg a USING (customer_id)
ORDER BY a.avg_ticket DESC, c.customer_id LIMIT 1
