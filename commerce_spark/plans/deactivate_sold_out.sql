SELECT product_id, stock, CASE WHEN stock = 0 THEN false ELSE active END AS active,
       coalesce(stock = 0 AND coalesce(active, true), false) AS changed
FROM products
