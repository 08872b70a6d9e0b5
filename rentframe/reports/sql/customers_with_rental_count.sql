SELECT renter.*, count(rental_id) AS rental_count
FROM renter LEFT JOIN rental USING (customer_id)
GROUP BY ALL
HAVING rental_count IN (0, 20)
