SELECT product_id, name, price FROM products
WHERE price * (SELECT count(price) FROM products) > (SELECT sum(price) FROM products)
