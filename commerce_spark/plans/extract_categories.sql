SELECT CAST(row_number() OVER (ORDER BY category_name) AS BIGINT) AS category_id, category_name AS name
FROM (SELECT DISTINCT category_name FROM flat_products WHERE category_name IS NOT NULL)
