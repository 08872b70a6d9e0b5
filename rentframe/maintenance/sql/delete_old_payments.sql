SELECT * FROM payment WHERE last_update IS NULL OR last_update >= TIMESTAMP '2023-07-01'
