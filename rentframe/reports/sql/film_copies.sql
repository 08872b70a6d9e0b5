SELECT film_id, title, inventory_id FROM inventory JOIN film USING (film_id)
