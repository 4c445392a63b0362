WITH judged AS (
  SELECT CAST(f.created_at AS DATE) AS chunk_date,
         coalesce(f.name IS NOT NULL AND f.price IS NOT NULL AND f.price > 0
                  AND (f.stock IS NULL OR f.stock >= 0)
                  AND (f.category_id IS NULL OR f.category_id IN (SELECT category_id FROM categories)), false) AS ok
  FROM flat_products f)
SELECT chunk_date, count(*) AS rows, count(*) FILTER (WHERE NOT ok) AS bad_rows,
       count(*) FILTER (WHERE NOT ok) = 0 AS accepted
FROM judged GROUP BY chunk_date
