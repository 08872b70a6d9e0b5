SELECT film_id, title, description, rental_rate, last_update
FROM (${film_events})
WHERE altered
QUALIFY present AND place = max(place) OVER (PARTITION BY film_id)
