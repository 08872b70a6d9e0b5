WITH loan AS (${copy_loans}),
spare AS (
    SELECT *, row_number() OVER (PARTITION BY film_id ORDER BY inventory_id) AS turn
    FROM loan own
    WHERE open_rentals = 0
      AND inventory_id NOT IN (SELECT inventory_id FROM rental WHERE rental_date >= DATE '2025-01-01' - 90)
      AND EXISTS (FROM loan WHERE film_id = own.film_id AND store_id = own.store_id
                              AND open_rentals = 0 AND inventory_id < own.inventory_id)
),
bare AS (
    SELECT film_id, store_id, row_number() OVER (PARTITION BY film_id ORDER BY store_id) AS turn
    FROM loan
    WHERE store_id IN (SELECT managed_store_id FROM staff)
    GROUP BY 1, 2
    HAVING min(open_rentals) > 0
)
SELECT film_id, inventory_id, spare.store_id AS from_store_id, bare.store_id AS to_store_id
FROM spare JOIN bare USING (film_id, turn)
