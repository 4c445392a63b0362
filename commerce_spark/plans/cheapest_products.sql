SELECT CAST(row_number() OVER (ORDER BY price, product_id) AS INTEGER) AS rank,
       product_id, name, price, category_id
FROM products WHERE active ORDER BY price, product_id LIMIT 20
