SELECT 'categories' AS table_name, count(*) AS row_count FROM categories
UNION ALL SELECT 'customers', count(*) FROM customers
UNION ALL SELECT 'addresses', count(*) FROM addresses
UNION ALL SELECT 'products', count(*) FROM products
UNION ALL SELECT 'shop_orders', count(*) FROM shop_orders
UNION ALL SELECT 'order_items', count(*) FROM order_items
UNION ALL SELECT 'reviews', count(*) FROM reviews
UNION ALL SELECT 'shop_requests', count(*) FROM shop_requests
UNION ALL SELECT 'product_attributes', count(*) FROM product_attributes
UNION ALL SELECT 'catalog_docs', count(*) FROM catalog_docs
UNION ALL SELECT 'flat_products', count(*) FROM flat_products
UNION ALL SELECT 'wide_orders', count(*) FROM wide_orders
