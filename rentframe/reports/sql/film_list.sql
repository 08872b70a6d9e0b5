SELECT film_id AS FID, title, description, category, rental_rate AS price, length, rating,
       (SELECT string_agg(first_name || ' ' || last_name, ', ' ORDER BY first_name || ' ' || last_name)
        FROM film_actor JOIN actor USING (actor_id)
        WHERE film_actor.film_id = film.film_id) AS actors
FROM film LEFT JOIN (${film_categories}) USING (film_id)
