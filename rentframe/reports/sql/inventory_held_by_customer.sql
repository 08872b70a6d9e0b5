SELECT inventory_id, holder_id AS customer_id,
       CASE open_rentals WHEN 0 THEN 'free' WHEN 1 THEN 'held' ELSE 'conflict' END AS status
FROM (${copy_loans})
