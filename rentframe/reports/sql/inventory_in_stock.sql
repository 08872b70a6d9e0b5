SELECT inventory_id, open_rentals = 0 AS in_stock FROM (${copy_loans})
