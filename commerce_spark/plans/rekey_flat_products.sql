WITH cats AS (SELECT row_number() OVER (ORDER BY category_name) AS category_id, category_name
              FROM (SELECT DISTINCT category_name FROM flat_products WHERE category_name IS NOT NULL))
SELECT f.product_id, f.name, f.description, f.price, f.stock, CAST(c.category_id AS BIGINT) AS category_id,
       f.created_at, f.active
FROM flat_products f LEFT JOIN cats c USING (category_name)
