SELECT film_id, length::BIGINT AS Res1, length::BIGINT + 5 AS Res2 FROM film
