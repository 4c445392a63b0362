SELECT p.product_id, CAST(sum(r.quantity) AS BIGINT) AS units, p.stock AS stock_before,
       CAST(p.stock - sum(r.quantity) AS BIGINT) AS stock_after, p.stock - sum(r.quantity) < 0 AS negative
FROM (SELECT DISTINCT * FROM shop_requests WHERE kind = 'add_item' AND quantity >= 1) r
JOIN products p USING (product_id) GROUP BY p.product_id, p.stock
