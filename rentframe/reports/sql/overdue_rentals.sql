SELECT rental_id, customer_id, first_name || ' ' || last_name AS customer_name, phone, title,
       DATE '2025-01-01' - rental_date::DATE - rental_duration AS days_overdue,
       CASE WHEN days_overdue > 2 * rental_duration THEN replacement_cost ELSE 0.00 END AS replacement_due
FROM rental JOIN inventory USING (inventory_id) JOIN film USING (film_id)
LEFT JOIN renter USING (customer_id) LEFT JOIN address USING (address_id)
WHERE return_date IS NULL AND days_overdue > 0
