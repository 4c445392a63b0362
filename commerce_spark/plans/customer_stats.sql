WITH per AS (
  SELECT customer_id, count(*) AS n, sum(total) AS s, count(total) AS nt,
         max(ordered_at) AS last_order
  FROM shop_orders GROUP BY customer_id),
cents AS (
  SELECT *, CAST(s * 100 AS HUGEINT) AS c FROM per)
SELECT c.customer_id, c.name, c.email,
       CAST(coalesce(p.n, 0) AS BIGINT) AS order_count,
       CAST(p.s AS DECIMAL(20,2)) AS total_spent,
       CAST(CASE WHEN p.nt > 0 THEN sign(p.c) * ((2 * abs(p.c) + p.nt) // (2 * p.nt)) END / 100
            AS DECIMAL(12,2)) AS avg_ticket,
       p.last_order
FROM customers c LEFT JOIN cents p USING (customer_id)
