SELECT customer_id,
       CAST(CASE WHEN registered_at IS NULL THEN NULL
                 ELSE trunc((epoch_us(TIMESTAMP '2027-01-01 00:00:00') - epoch_us(registered_at)) / 86400000000)
            END AS INTEGER) AS days
FROM customers
