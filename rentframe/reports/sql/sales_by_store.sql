SELECT city || ',' || country AS store, first_name || ' ' || last_name AS manager, total_sales
FROM (SELECT store_id, sum(amount)::DECIMAL(18, 2) AS total_sales FROM (${copy_payments}) GROUP BY 1) sales
JOIN staff ON managed_store_id = sales.store_id
JOIN address ON address.address_id = managed_address_id
WHERE store IS NOT NULL
ORDER BY strip_accents(lower(country)), strip_accents(lower(city))
