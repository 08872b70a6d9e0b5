SELECT inventory_id, film_id, store_id, count(rental_id) AS rentals,
       count(rental_id) - count(return_date) AS open_rentals, max(rental_date) AS last_rental_date
FROM inventory LEFT JOIN rental USING (inventory_id)
GROUP BY ALL
