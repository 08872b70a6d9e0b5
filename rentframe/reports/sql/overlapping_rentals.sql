SELECT a.rental_id AS rental_id_a, b.rental_id AS rental_id_b, inventory_id,
       greatest(a.rental_date, b.rental_date) AS overlap_start, least(a.return_date, b.return_date) AS overlap_end
FROM rental a JOIN rental b USING (inventory_id)
WHERE a.rental_id < b.rental_id AND (overlap_end IS NULL OR overlap_end > overlap_start)
