WITH billed AS (
    SELECT film_id,
           upper(first_name[1]) || lower(first_name[2:]) || ' ' || upper(last_name[1]) || lower(last_name[2:]) AS name
    FROM film_actor JOIN actor USING (actor_id)
)
SELECT film_id AS FID, title, description, category, rental_rate AS price, length, rating,
       (SELECT string_agg(name, ', ' ORDER BY name) FROM billed WHERE billed.film_id = film.film_id) AS actors
FROM film LEFT JOIN (${film_categories}) USING (film_id)
