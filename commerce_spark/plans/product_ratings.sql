WITH valid AS (
  SELECT product_id, rating, row_number() OVER (PARTITION BY product_id, customer_id
                                                ORDER BY reviewed_at NULLS LAST, review_id) AS place
  FROM reviews WHERE rating BETWEEN 1 AND 5 AND customer_id IN (SELECT customer_id FROM customers)),
rated AS (SELECT product_id, count(*) AS n, sum(rating) AS total FROM valid WHERE place = 1 GROUP BY 1)
SELECT p.product_id, p.name, coalesce(n, 0) AS reviews,
       CAST(((200 * total + n) // (2 * n)) / 100.0 AS DECIMAL(3,2)) AS mean_rating
FROM products p LEFT JOIN rated USING (product_id)
