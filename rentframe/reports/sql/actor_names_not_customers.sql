WITH person AS (
    SELECT *, [strip_accents(lower(first_name)), strip_accents(lower(last_name))] AS name
    FROM (SELECT first_name, last_name, false AS is_customer FROM actor
          UNION ALL
          SELECT first_name, last_name, true FROM renter)
    WHERE first_name[1] IN ('J', 'j') AND last_name[1] IN ('D', 'd')
)
SELECT first_name, last_name
FROM person
QUALIFY NOT bool_or(is_customer) OVER (PARTITION BY name)
    AND row_number() OVER (PARTITION BY name ORDER BY first_name, last_name) = 1
