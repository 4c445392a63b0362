SELECT p.product_id, p.name, c.name AS category, p.price
FROM products p LEFT JOIN categories c USING (category_id) WHERE p.stock = 0
