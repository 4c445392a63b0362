SELECT r.request_id, r.order_id, o.status AS old_status, r.new_status,
       NOT coalesce(o.status = 'cancelled' AND NOT coalesce(r.new_status = 'cancelled', false), false) AS allowed
FROM (SELECT DISTINCT * FROM shop_requests WHERE kind = 'status') r JOIN shop_orders o USING (order_id)
