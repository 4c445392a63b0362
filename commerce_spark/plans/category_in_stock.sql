SELECT product_id, name, price, stock FROM products WHERE category_id = 1 AND stock > 0
