SELECT own.film_id, own.actor_id, string_agg(other.actor_id::VARCHAR, ',' ORDER BY other.actor_id) AS other_ids
FROM film_actor own LEFT JOIN film_actor other ON other.film_id = own.film_id AND other.actor_id <> own.actor_id
GROUP BY 1, 2
