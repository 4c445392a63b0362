WITH lines AS (SELECT DISTINCT * FROM order_items),
per AS (SELECT p.category_id, count(DISTINCT l.order_id) AS orders,
               sum(l.quantity) AS units, sum(l.subtotal) AS revenue
        FROM lines l JOIN products p USING (product_id) GROUP BY 1)
SELECT c.category_id, c.name AS category, CAST(coalesce(per.orders, 0) AS BIGINT) AS orders,
       CAST(per.units AS BIGINT) AS units, CAST(per.revenue AS DECIMAL(20,2)) AS revenue
FROM categories c LEFT JOIN per USING (category_id)
