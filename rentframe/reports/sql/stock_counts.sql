SELECT count(*) FILTER (open_rentals = 0) AS copies_in_stock, count(*) FILTER (open_rentals > 0) AS copies_out
FROM (${copy_loans})
