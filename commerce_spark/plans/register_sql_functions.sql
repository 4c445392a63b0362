WITH spend AS (SELECT customer_id, count(*) AS n, coalesce(sum(total), 0) AS total FROM shop_orders GROUP BY 1),
buyer AS (SELECT order_id, min(customer_id) AS customer_id FROM shop_orders GROUP BY 1),
product AS (SELECT product_id, min(category_id) AS category_id FROM products GROUP BY 1)
SELECT item_id, b.customer_id, coalesce(s.n, 0) AS order_count,
       CAST(coalesce(s.total, 0) AS DECIMAL(20,2)) AS total_spend,
       CASE WHEN s.total >= 1000 THEN 'VIP' WHEN s.total >= 200 THEN 'Regular' ELSE 'New' END AS segment,
       c.name AS category, CAST(round(unit_price * 0.85, 2) AS DECIMAL(12,2)) AS discounted_price
FROM (SELECT DISTINCT ON (item_id) * FROM order_items) l
LEFT JOIN buyer b USING (order_id) LEFT JOIN spend s ON s.customer_id = b.customer_id
LEFT JOIN product USING (product_id) LEFT JOIN categories c USING (category_id)
