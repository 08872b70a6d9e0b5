SELECT customer_id, first_name, last_name, min(entry) AS first_position
FROM (SELECT customer_id, row_number() OVER (ORDER BY rental_date, rental_id) AS entry FROM rental)
JOIN renter USING (customer_id)
GROUP BY ALL
ORDER BY first_position
