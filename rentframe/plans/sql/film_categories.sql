-- Each film with each of its distinct categories.
SELECT DISTINCT film_id, category
FROM (SELECT film_id, unnest(categories) AS category FROM film)
WHERE category IS NOT NULL
