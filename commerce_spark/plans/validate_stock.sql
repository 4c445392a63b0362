SELECT r.request_id, r.product_id, r.quantity, p.stock
FROM (SELECT DISTINCT * FROM shop_requests WHERE kind = 'add_item') r JOIN products p USING (product_id)
WHERE r.quantity > p.stock
