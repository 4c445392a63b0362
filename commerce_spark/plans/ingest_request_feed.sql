WITH r AS (SELECT DISTINCT * FROM shop_requests),
j AS (
  SELECT request_id, kind, requested_at, received_at,
         CASE WHEN kind IS NULL OR kind NOT IN ('status','add_item','cancel','remove_item','price','transfer','order_update')
                THEN 'unknown_kind'
              WHEN (kind = 'status' AND (order_id IS NULL OR new_status IS NULL))
                OR (kind = 'add_item' AND (order_id IS NULL OR product_id IS NULL OR quantity IS NULL))
                OR (kind = 'cancel' AND order_id IS NULL)
                OR (kind = 'remove_item' AND item_id IS NULL)
                OR (kind = 'price' AND (product_id IS NULL OR new_price IS NULL))
                OR (kind = 'transfer' AND (product_id IS NULL OR to_product_id IS NULL OR quantity IS NULL))
                OR (kind = 'order_update' AND (order_id IS NULL OR (new_status IS NULL AND new_total IS NULL)))
                THEN 'missing_field' END AS reason
  FROM r)
SELECT request_id, kind, requested_at, received_at, reason IS NULL AS valid, reason FROM j
