SELECT customer_id, name, email FROM customers WHERE lower(email) = lower('VENTAS@orvalle.example')
