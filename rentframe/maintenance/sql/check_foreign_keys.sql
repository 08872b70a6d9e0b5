WITH used (child_table, child_column, missing_id) AS (
    SELECT 'film_actor', * FROM (UNPIVOT (SELECT actor_id, film_id FROM film_actor) ON COLUMNS(*))
    UNION ALL SELECT 'inventory', * FROM (UNPIVOT (SELECT film_id, store_id FROM inventory) ON COLUMNS(*))
    UNION ALL SELECT 'renter', * FROM (UNPIVOT (SELECT store_id, address_id FROM renter) ON COLUMNS(*))
    UNION ALL SELECT 'staff', * FROM (UNPIVOT (SELECT store_id, address_id, managed_address_id FROM staff)
        ON COLUMNS(*))
    UNION ALL SELECT 'rental', * FROM (UNPIVOT (SELECT inventory_id, customer_id, staff_id FROM rental) ON COLUMNS(*))
    UNION ALL SELECT 'payment', * FROM (UNPIVOT (SELECT customer_id, staff_id, rental_id FROM payment) ON COLUMNS(*))
),
present (child_column, missing_id) AS (
    SELECT 'actor_id', actor_id FROM actor
    UNION ALL SELECT 'film_id', film_id FROM film
    UNION ALL SELECT 'store_id', managed_store_id FROM staff
    UNION ALL SELECT unnest(['address_id', 'managed_address_id']), address_id FROM address
    UNION ALL SELECT 'inventory_id', inventory_id FROM inventory
    UNION ALL SELECT 'customer_id', customer_id FROM renter
    UNION ALL SELECT 'staff_id', staff_id FROM staff
    UNION ALL SELECT 'rental_id', rental_id FROM rental
)
SELECT *, count(*) AS orphan_rows FROM used ANTI JOIN present USING (child_column, missing_id) GROUP BY ALL
