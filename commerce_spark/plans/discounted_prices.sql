SELECT product_id, name, price, CAST(round(price * 0.85, 2) AS DECIMAL(12,2)) AS discounted_price
FROM products WHERE active
