SELECT film_id, store_id, count(*) AS copies, count(*) FILTER (open_rentals > 0) AS copies_out,
       count(*) FILTER (open_rentals = 0) AS copies_in_stock
FROM (${copy_loans})
GROUP BY 1, 2
