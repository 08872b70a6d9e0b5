SELECT rental_id, date_trunc('month', rental_date)::DATE AS rental_month, rental_date, inventory.store_id, film_id,
       title,
       customer_id, renter.first_name || ' ' || renter.last_name AS customer_name, city, country,
       staff.first_name || ' ' || staff.last_name AS staff_name,
       return_date::DATE - rental_date::DATE AS days_kept,
       if(days_kept < rental_duration, 0, days_kept - rental_duration) AS late_days,
       (SELECT coalesce(sum(amount), 0) FROM payment WHERE payment.rental_id = rental.rental_id)::DECIMAL(18, 2) AS paid
FROM rental
LEFT JOIN inventory USING (inventory_id) LEFT JOIN film USING (film_id)
LEFT JOIN renter USING (customer_id) LEFT JOIN address USING (address_id)
LEFT JOIN staff USING (staff_id)
