SELECT product_id, name, price FROM products WHERE price BETWEEN 100 AND 500
