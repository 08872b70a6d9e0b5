SELECT film_id, title, description
FROM (${film_events})
WHERE reworded
QUALIFY present AND place = max(place) OVER (PARTITION BY film_id)
