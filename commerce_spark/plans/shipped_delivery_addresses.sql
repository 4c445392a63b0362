SELECT DISTINCT c.name AS customer, a.street, a.city, 'shipped' AS status
FROM shop_orders o JOIN customers c USING (customer_id) JOIN addresses a ON a.address_id = o.address_id
WHERE o.status = 'shipped'
