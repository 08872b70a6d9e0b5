-- Each copy with its number of open rentals, and its holder if there is exactly one.
SELECT inventory.inventory_id, film_id, store_id, count(rental_id) AS open_rentals,
       CASE WHEN count(rental_id) = 1 THEN min(customer_id) END AS holder_id
FROM inventory LEFT JOIN rental ON rental.inventory_id = inventory.inventory_id AND return_date IS NULL
GROUP BY 1, 2, 3
