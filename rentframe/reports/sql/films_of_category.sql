SELECT * EXCLUDE (categories)
FROM film
WHERE len(list_distinct(categories)) = 1 AND strip_accents(lower(list_distinct(categories)[1])) = 'action'
