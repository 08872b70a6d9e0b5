WITH judged AS (
    SELECT *, coalesce(rating <> 'G' AND (length > 120 OR release_year <= 1999), false) AS matched,
           sign(replacement_cost) * (((abs(replacement_cost) * 100)::INTEGER + 3) // 6) * 0.01 AS cap,
           matched AND cap < rental_rate AS changed
    FROM film
)
SELECT film_id, if(changed, cap, rental_rate)::DECIMAL(5, 2) AS rental_rate, matched, changed,
       if(changed, TIMESTAMP '2025-01-01', last_update) AS last_update
FROM judged
