SELECT CAST(row_number() OVER (ORDER BY o.ordered_at DESC NULLS LAST, o.order_id DESC) AS INTEGER) AS rank,
       o.order_id, c.name AS customer, c.email, o.ordered_at, o.total, o.status
FROM shop_orders o JOIN customers c USING (customer_id)
ORDER BY o.ordered_at DESC NULLS LAST, o.order_id DESC LIMIT 10
