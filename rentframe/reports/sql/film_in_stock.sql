SELECT inventory_id, film_id, store_id, count(*) OVER (PARTITION BY film_id, store_id) AS film_count
FROM (${copy_loans})
WHERE open_rentals = 0
