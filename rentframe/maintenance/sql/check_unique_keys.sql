WITH line AS (${valid_lines}),
loan AS (
    SELECT rental_date, inventory_id, customer_id FROM rental
    UNION ALL
    SELECT try_cast(cell['rental_date'] AS TIMESTAMP), try_cast(cell['inventory_id'] AS BIGINT),
           try_cast(cell['customer_id'] AS BIGINT)
    FROM line WHERE target_table = 'rental'
),
held (table_name, key_name, key_value) AS (
    SELECT 'film', 'primary', film_id::VARCHAR FROM film
    UNION ALL SELECT 'renter', 'primary', customer_id::VARCHAR FROM renter
    UNION ALL SELECT 'rental', 'primary', rental_id::VARCHAR FROM rental
    UNION ALL SELECT 'payment', 'primary', payment_id::VARCHAR FROM payment
    UNION ALL SELECT 'staff', 'unique', managed_store_id::VARCHAR FROM staff
    UNION ALL
    SELECT 'rental', 'unique', concat_ws('|', strftime(rental_date, '%Y-%m-%d %H:%M:%S.%f'), inventory_id,
           customer_id) FROM loan
    UNION ALL
    SELECT target_table, 'primary', try_cast(cell[replace(target_table, 'renter', 'customer') || '_id']
           AS BIGINT)::VARCHAR
    FROM line
)
SELECT *, count(*) AS row_count FROM held WHERE key_value IS NOT NULL GROUP BY ALL HAVING row_count > 1
