SELECT customer_id, order_id, ordered_at, total, status FROM (
  SELECT o.*, row_number() OVER (PARTITION BY customer_id
                                 ORDER BY ordered_at DESC NULLS LAST, order_id DESC) AS rn
  FROM shop_orders o WHERE customer_id IN (SELECT customer_id FROM customers))
WHERE rn = 1
