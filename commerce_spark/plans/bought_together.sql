WITH baskets AS (SELECT DISTINCT order_id, product_id FROM order_items SEMI JOIN products USING (product_id)),
shared AS (SELECT x.product_id, y.product_id AS partner_id, count(*) AS shared_orders
           FROM baskets x JOIN baskets y ON x.order_id = y.order_id AND x.product_id <> y.product_id GROUP BY ALL),
ranked AS (SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY shared_orders DESC, partner_id) AS rank FROM shared)
SELECT r.product_id, CAST(rank AS INTEGER) AS rank, partner_id, p.name AS partner_name, shared_orders
FROM ranked r JOIN products p ON p.product_id = partner_id WHERE rank <= 5
