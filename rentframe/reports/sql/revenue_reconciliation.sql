WITH traced AS (
    SELECT amount, payment.rental_id, film.film_id, coalesce(len(list_distinct(categories)), 0) AS listed
    FROM payment
    LEFT JOIN rental USING (rental_id)
    LEFT JOIN inventory USING (inventory_id)
    LEFT JOIN film ON film.film_id = inventory.film_id
)
SELECT count(*) AS num_payments, count(rental_id) AS with_rental, max(amount) AS largest,
       sum(amount)::DECIMAL(18, 2) AS total,
       coalesce(sum(amount) FILTER (rental_id IS NULL), 0)::DECIMAL(18, 2) AS no_rental,
       coalesce(sum(amount) FILTER (rental_id IS NOT NULL AND film_id IS NULL), 0)::DECIMAL(18, 2) AS broken_link,
       coalesce(sum(amount) FILTER (film_id IS NOT NULL AND listed = 0), 0)::DECIMAL(18, 2) AS uncategorised,
       coalesce(sum(amount) FILTER (listed > 0), 0)::DECIMAL(18, 2) AS categorised,
       coalesce(sum(amount * (listed - 1)) FILTER (listed > 0), 0)::DECIMAL(18, 2) AS counted_again
FROM traced
