WITH lines AS (SELECT DISTINCT * FROM order_items),
per AS (SELECT l.product_id, sum(l.quantity) AS units, sum(l.subtotal) AS revenue
        FROM lines l GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY per.units DESC, per.product_id) AS INTEGER) AS rank,
       per.product_id, p.name, c.name AS category, CAST(per.units AS BIGINT) AS units,
       CAST(per.revenue AS DECIMAL(20,2)) AS revenue
FROM per JOIN products p USING (product_id) JOIN categories c ON c.category_id = p.category_id
ORDER BY per.units DESC, per.product_id LIMIT 10
