SELECT order_id, customer_id, ordered_at, total, status FROM shop_orders
WHERE status = 'delivered' AND ordered_at < CAST(DATE '2027-01-01' - INTERVAL 90 DAY AS TIMESTAMP)
