SELECT title, rating
FROM film
WHERE EXISTS (SELECT 1 FROM film matching WHERE contains(lower(matching.title), 'pet')
    AND matching.rating = film.rating)
