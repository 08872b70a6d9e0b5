WITH used AS (
    SELECT category, count(*) AS films, list(rating) AS found
    FROM film JOIN (${film_categories}) USING (film_id)
    GROUP BY 1
)
SELECT category, films,
       nullif(array_to_string([r FOR r IN ['G', 'PG', 'PG-13', 'R', 'NC-17'] IF list_contains(found, r)], ', '), '')
           AS ratings
FROM used
