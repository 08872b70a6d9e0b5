SELECT first_name, last_name,
       CASE WHEN count(*) < 20 THEN 'newcomer' WHEN count(*) < 30 THEN 'prolific actor'
           ELSE 'hollywood star' END AS level,
       count(*) AS cnt
FROM actor JOIN film_actor USING (actor_id)
GROUP BY actor_id, first_name, last_name
HAVING cnt <= 99999
