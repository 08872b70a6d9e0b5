-- Each rental of a known copy and film, with its rate and the late days that it is charged for.
SELECT rental.*, rental_rate,
       greatest(coalesce(return_date::DATE - rental_date::DATE - rental_duration, 0), 0) AS late_days
FROM rental JOIN inventory USING (inventory_id) JOIN film USING (film_id)
