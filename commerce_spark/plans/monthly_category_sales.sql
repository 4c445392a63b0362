WITH sold AS (SELECT p.category_id, CAST(date_trunc('month', o.ordered_at) AS DATE) AS month, sum(quantity) AS units, sum(subtotal) AS revenue
              FROM (SELECT DISTINCT * FROM order_items) l JOIN shop_orders o USING (order_id) JOIN products p USING (product_id)
              WHERE ordered_at IS NOT NULL AND p.category_id IN (SELECT category_id FROM categories) GROUP BY 1, 2),
months AS (SELECT CAST(unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH)) AS DATE) AS month FROM sold),
grid AS (SELECT c.category_id, c.name AS category, m.month, CAST(coalesce(s.units, 0) AS BIGINT) AS units,
                CAST(coalesce(s.revenue, 0) AS DECIMAL(20,2)) AS revenue
         FROM categories c CROSS JOIN months m LEFT JOIN sold s ON s.category_id = c.category_id AND s.month = m.month)
SELECT *, CAST(sum(revenue) OVER w AS DECIMAL(20,2)) AS running_revenue, CAST(revenue - lag(revenue) OVER w AS DECIMAL(20,2)) AS change,
       CAST(rank() OVER (PARTITION BY month ORDER BY revenue DESC) AS INTEGER) AS sales_rank
FROM grid WINDOW w AS (PARTITION BY category_id ORDER BY month)
