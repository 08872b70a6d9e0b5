WITH planned AS (
    SELECT customer_id, customer_id + if(create_date < TIMESTAMP '2020-01-01', 1000000000000, 0) AS new_id FROM renter
),
allowed AS (FROM planned WHERE (SELECT count(DISTINCT new_id) = count(*) FROM planned))
SELECT table_name, row_id, coalesce(new_id, customer_id) AS customer_id
FROM (SELECT 'renter' AS table_name, customer_id AS row_id, customer_id FROM renter
      UNION ALL SELECT 'rental', rental_id, customer_id FROM rental
      UNION ALL SELECT 'payment', payment_id, customer_id FROM payment)
LEFT JOIN allowed USING (customer_id)
