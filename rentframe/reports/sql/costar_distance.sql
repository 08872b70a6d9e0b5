WITH RECURSIVE part AS (SELECT actor_id, film_id FROM film_actor SEMI JOIN actor USING (actor_id)),
reached (actor_id, distance) USING KEY (actor_id) AS (
    (SELECT actor_id, 0 FROM part GROUP BY actor_id ORDER BY count(*) DESC, actor_id LIMIT 1)
    UNION ALL
    SELECT DISTINCT other.actor_id, reached.distance + 1
    FROM reached JOIN part own USING (actor_id) JOIN part other ON other.film_id = own.film_id
    WHERE other.actor_id NOT IN (SELECT actor_id FROM recurring.reached)
)
SELECT actor_id, distance FROM actor LEFT JOIN reached USING (actor_id)
