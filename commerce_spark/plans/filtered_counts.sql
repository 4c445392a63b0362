SELECT
  (SELECT count(*) FROM products
    WHERE contains(name, 'laptop') OR coalesce(contains(description, 'laptop'), false)) AS text_matches,
  (SELECT count(*) FROM products WHERE price BETWEEN 100 AND 500) AS price_band,
  (SELECT count(*) FROM wide_orders
    WHERE ordered_at > TIMESTAMP '2027-01-01 00:00:00' - INTERVAL 30 DAY) AS recent_orders,
  (SELECT count(*) FROM products WHERE category_id = 1 AND stock > 0) AS category_in_stock
