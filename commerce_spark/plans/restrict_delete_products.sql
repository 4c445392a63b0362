SELECT product_id, NOT EXISTS (SELECT 1 FROM order_items i WHERE i.product_id = p.product_id) AS deleted,
       CASE WHEN EXISTS (SELECT 1 FROM order_items i WHERE i.product_id = p.product_id)
            THEN 'referenced_by_order_items' END AS reason
FROM products p WHERE active = false
