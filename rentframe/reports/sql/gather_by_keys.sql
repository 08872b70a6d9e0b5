SELECT sortby, customer_id, first_name, last_name
FROM (SELECT customer_id, row_number() OVER (ORDER BY payment_date, payment_id) AS sortby FROM payment)
JOIN renter USING (customer_id)
ORDER BY sortby
