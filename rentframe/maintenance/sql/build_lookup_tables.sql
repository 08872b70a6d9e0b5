WITH mention (lookup, name, country) AS (
    SELECT 'city', city, country FROM address
    UNION ALL SELECT 'country', country, NULL FROM address
    UNION ALL SELECT 'language', language_name, NULL FROM film
    UNION ALL SELECT 'language', original_language_name, NULL FROM film
    UNION ALL SELECT 'category', category, NULL FROM (${film_categories})
)
SELECT lookup, row_number() OVER (PARTITION BY lookup ORDER BY name, country NULLS FIRST) AS entry_id,
       name, country, count(*) AS uses
FROM mention
WHERE name IS NOT NULL
GROUP BY lookup, name, country
