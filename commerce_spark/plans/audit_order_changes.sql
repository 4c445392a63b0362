WITH r AS (SELECT DISTINCT * FROM shop_requests WHERE kind = 'order_update'),
applied AS (
  SELECT r.request_id, r.order_id, r.new_status, r.new_total, r.requested_at,
         o.status AS stored_status, o.total AS stored_total
  FROM r JOIN shop_orders o USING (order_id)
  WHERE r.new_status IS NULL OR r.new_status IN ('pending','processing','shipped','delivered','cancelled')),
before AS (
  SELECT *,
    coalesce(last_value(new_status IGNORE NULLS) OVER (PARTITION BY order_id ORDER BY request_id
             ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), stored_status) AS old_status,
    coalesce(last_value(new_total IGNORE NULLS) OVER (PARTITION BY order_id ORDER BY request_id
             ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), stored_total) AS old_total
  FROM applied)
SELECT request_id, order_id, old_status, coalesce(new_status, old_status) AS new_status,
       CAST(old_total AS DECIMAL(10,2)) AS old_total,
       CAST(coalesce(new_total, old_total) AS DECIMAL(10,2)) AS new_total,
       requested_at AS changed_at
FROM before
WHERE coalesce(old_status <> coalesce(new_status, old_status), false)
   OR coalesce(old_total <> coalesce(new_total, old_total), false)
