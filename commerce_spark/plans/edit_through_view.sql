SELECT order_id, customer_id, ordered_at, total, 'processing' AS status FROM shop_orders WHERE status = 'pending'
