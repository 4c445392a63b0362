SELECT * FROM shop_orders o
WHERE NOT (o.status = 'cancelled' AND NOT EXISTS (SELECT 1 FROM order_items i WHERE i.order_id = o.order_id))
   OR o.status IS NULL
