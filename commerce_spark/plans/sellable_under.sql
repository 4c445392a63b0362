SELECT product_id, name, price FROM products WHERE active AND stock > 0 AND price < 200
