WITH judged AS (
    SELECT *, if(return_date IS NULL, (SELECT min(rental_date) FROM rental
                                       WHERE inventory_id = own.inventory_id AND rental_date > own.rental_date), NULL)
                  AS out_again
    FROM rental own
)
SELECT rental_id, rental_date, inventory_id, customer_id, coalesce(return_date, out_again) AS return_date, staff_id,
       if(out_again IS NULL, last_update, TIMESTAMP '2025-01-01') AS last_update, out_again IS NOT NULL AS recorded
FROM judged
