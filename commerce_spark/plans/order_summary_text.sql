WITH counts AS (SELECT order_id, count(DISTINCT item_id) AS n FROM order_items GROUP BY 1)
SELECT o.order_id, 'Cliente: ' || c.name || ' | Items: ' || CAST(coalesce(k.n, 0) AS VARCHAR)
       || ' | Total: $' || CAST(o.total AS VARCHAR) AS summary
FROM shop_orders o JOIN customers c USING (customer_id) LEFT JOIN counts k USING (order_id)
