SELECT CAST(row_number() OVER (ORDER BY ordered_at DESC, order_id DESC) AS INTEGER) AS rank,
       order_id, customer_id, ordered_at, total, status
FROM shop_orders WHERE ordered_at > TIMESTAMP '2027-01-01 00:00:00' - INTERVAL 30 DAY
ORDER BY ordered_at DESC, order_id DESC LIMIT 100
