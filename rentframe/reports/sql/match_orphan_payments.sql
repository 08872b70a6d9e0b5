SELECT payment_id, customer_id, rental_id AS unknown_rental_id,
       (SELECT rental.rental_id FROM rental
        WHERE rental.customer_id = payment.customer_id AND rental_date <= payment_date
        ORDER BY rental_date DESC, rental.rental_id DESC LIMIT 1) AS likely_rental_id
FROM payment
WHERE rental_id IS NOT NULL AND rental_id NOT IN (SELECT rental_id FROM rental)
