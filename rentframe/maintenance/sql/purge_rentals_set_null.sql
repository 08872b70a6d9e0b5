SELECT * REPLACE (if(detached, NULL, rental_id) AS rental_id)
FROM (SELECT *, EXISTS (FROM rental WHERE rental.rental_id = payment.rental_id
      AND return_date < TIMESTAMP '2023-07-01') AS detached
      FROM payment)
