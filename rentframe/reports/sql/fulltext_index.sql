SELECT word, film_id, count(*) AS hits, count(*) OVER (PARTITION BY word) AS film_count
FROM (SELECT film_id, lower(unnest(regexp_extract_all(concat_ws(' ', title, description), '[\pL\pN]+'))) AS word
      FROM film)
GROUP BY word, film_id
