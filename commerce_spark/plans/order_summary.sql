SELECT o.order_id, c.name AS customer, c.email, o.ordered_at, o.total, o.status,
       CAST((SELECT count(DISTINCT i.item_id) FROM order_items i WHERE i.order_id = o.order_id)
            AS BIGINT) AS item_count
FROM shop_orders o JOIN customers c USING (customer_id)
