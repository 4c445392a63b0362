SELECT address_id, customer_id, street, city, postal_code FROM addresses a
WHERE EXISTS (SELECT 1 FROM shop_orders o WHERE o.customer_id = a.customer_id AND o.status = 'shipped')
