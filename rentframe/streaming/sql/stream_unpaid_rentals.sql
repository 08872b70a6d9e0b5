SELECT rental_id, customer_id, rental_date
FROM rental
WHERE NOT EXISTS (
    FROM payment
    WHERE payment.rental_id = rental.rental_id AND amount > 0
        AND payment_date BETWEEN rental_date AND rental_date + INTERVAL 1 DAY)
