SELECT customer_id, CASE WHEN customer_id = 1 THEN last_name ELSE '0' END AS shown FROM renter
