WITH line AS (SELECT *, try_cast(cell['film_id'] AS BIGINT) AS given FROM (${valid_lines}) WHERE target_table = 'film'),
start AS (SELECT coalesce(max(film_id), 0) FROM (SELECT film_id FROM film UNION ALL SELECT given FROM line))
SELECT line_no,
       coalesce(given, (FROM start) + count(*) FILTER (given IS NULL) OVER (ORDER BY line_no)) AS film_id,
       cell['title'] AS title,
       cell['description'] AS description,
       cell['release_year']::INTEGER AS release_year,
       cell['language_name'] AS language_name,
       cell['original_language_name'] AS original_language_name,
       coalesce(cell['rental_duration'], '3')::INTEGER AS rental_duration,
       coalesce(cell['rental_rate'], '4.99')::DECIMAL(4, 2) AS rental_rate,
       cell['length']::INTEGER AS length,
       coalesce(cell['replacement_cost'], '19.99')::DECIMAL(5, 2) AS replacement_cost,
       if(map_contains(cell, 'rating'), cell['rating'], 'G') AS rating,
       CASE WHEN cell['special_features'] IS NOT NULL THEN coalesce(array_to_string(
           [feature FOR feature IN ['Trailers', 'Commentaries', 'Deleted Scenes', 'Behind the Scenes']
            IF list_contains(string_split(cell['special_features'], ','), feature)], ','), '') END AS special_features,
       coalesce(cell['last_update']::TIMESTAMP, received_at) AS last_update
FROM line
WHERE NOT EXISTS (FROM film WHERE film.film_id = given)
  AND NOT EXISTS (FROM line earlier WHERE earlier.given = line.given AND earlier.line_no < line.line_no)
