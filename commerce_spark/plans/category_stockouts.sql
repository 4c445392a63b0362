SELECT c.category_id, c.name, count(*) AS products,
       bool_or(p.stock = 0) AS any_out, bool_and(p.stock = 0) AS all_out
FROM categories c JOIN products p USING (category_id) GROUP BY 1, 2
