WITH kept AS (SELECT lower(email) AS email, min(customer_id) AS kept_id FROM customers
              WHERE email IS NOT NULL GROUP BY 1),
removed AS (SELECT c.customer_id, min(kept_id) AS kept_id FROM customers c JOIN kept k ON lower(c.email) = k.email
            WHERE c.customer_id <> kept_id GROUP BY 1)
SELECT customer_id, kept_id,
       (SELECT count(*) FROM shop_orders o WHERE o.customer_id = r.customer_id) AS orders,
       (SELECT count(*) FROM addresses a WHERE a.customer_id = r.customer_id) AS addresses,
       (SELECT count(*) FROM reviews v WHERE v.customer_id = r.customer_id) AS reviews
FROM removed r
