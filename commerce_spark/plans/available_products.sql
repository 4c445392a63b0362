SELECT p.product_id, p.name, c.name AS category, p.price, p.stock, p.description
FROM products p JOIN categories c USING (category_id) WHERE p.active AND p.stock > 0
