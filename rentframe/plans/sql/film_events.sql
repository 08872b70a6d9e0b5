-- The exported films and every removal and setting by the feed, ordered by place.
WITH judged AS (
    SELECT DISTINCT *,
           op <> 'update' OR coalesce(
               old_film_id <> new_film_id
               OR strip_accents(lower(old_title)) <> strip_accents(lower(new_title))
               OR strip_accents(lower(old_description)) <> strip_accents(lower(new_description)), false) AS reworded,
           op <> 'update'
               OR old_film_id IS DISTINCT FROM new_film_id
               OR old_title IS DISTINCT FROM new_title
               OR old_description IS DISTINCT FROM new_description
               OR old_rental_rate IS DISTINCT FROM new_rental_rate AS altered
    FROM film_change
)
SELECT film_id, [0, 0, 0]::BIGINT[] AS place, true AS present, title, description, rental_rate,
       last_update, true AS reworded, true AS altered
FROM film
UNION ALL
SELECT old_film_id, [1, seq, 0], false, NULL, NULL, NULL, changed_at, reworded, altered
FROM judged WHERE op IN ('update', 'delete') AND old_film_id IS NOT NULL
UNION ALL
SELECT new_film_id, [1, seq, 1], true, new_title, new_description, new_rental_rate, changed_at, reworded, altered
FROM judged WHERE op IN ('update', 'insert') AND new_film_id IS NOT NULL
