WITH truth AS (FROM (${film_events}) QUALIFY present AND place = max(place) OVER (PARTITION BY film_id))
SELECT film_id, truth.title, truth.description, mirror.title AS mirror_title, mirror.description AS mirror_description
FROM truth JOIN (${film_text_sync}) mirror USING (film_id)
WHERE truth.title IS DISTINCT FROM mirror.title OR truth.description IS DISTINCT FROM mirror.description
