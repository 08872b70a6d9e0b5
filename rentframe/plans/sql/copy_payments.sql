-- Each payment that leads to a known copy, with that copy's film and store.
SELECT payment.*, inventory.film_id, inventory.store_id
FROM payment JOIN rental USING (rental_id) JOIN inventory USING (inventory_id)
