WITH section AS (
    SELECT actor_id, category,
           string_agg(title, ', ' ORDER BY icu_sort_key(strip_accents(lower(title)), 'en'), title) AS titles
    FROM film_actor JOIN film USING (film_id) JOIN (${film_categories}) USING (film_id)
    GROUP BY 1, 2
)
SELECT actor_id, first_name, last_name,
       string_agg(category || ': ' || titles, '; '
                  ORDER BY icu_sort_key(strip_accents(lower(category)), 'en'), category) AS film_info
FROM actor LEFT JOIN section USING (actor_id)
GROUP BY 1, 2, 3
