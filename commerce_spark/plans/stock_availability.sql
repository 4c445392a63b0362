SELECT r.request_id, r.product_id, r.quantity, p.stock >= r.quantity AS has_stock
FROM (SELECT DISTINCT * FROM shop_requests WHERE kind = 'add_item') r
LEFT JOIN products p USING (product_id)
