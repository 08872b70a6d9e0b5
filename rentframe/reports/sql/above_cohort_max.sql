WITH counted AS (SELECT customer_id, count(*) AS rental_count FROM rental GROUP BY 1),
cohort AS (
    SELECT rental_count
    FROM counted JOIN renter USING (customer_id) JOIN address USING (address_id)
    WHERE strip_accents(lower(country)) IN ('united states', 'canada', 'mexico')
)
SELECT * FROM counted WHERE rental_count > (SELECT max(rental_count) FROM cohort)
