SELECT o.customer_id, o.order_id, o.ordered_at, o.total, o.status,
       CAST((SELECT count(DISTINCT i.item_id) FROM order_items i WHERE i.order_id = o.order_id)
            AS BIGINT) AS item_count
FROM shop_orders o
WHERE o.status IS NOT NULL AND o.status NOT IN ('cancelled', 'delivered')
