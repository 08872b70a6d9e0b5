WITH RECURSIVE store AS (SELECT managed_store_id AS store_id FROM staff WHERE managed_store_id IS NOT NULL),
housed AS (
    FROM staff
    WHERE address_id IN (SELECT address_id FROM address)
      AND (managed_address_id IS NULL OR managed_address_id IN (SELECT address_id FROM address))
),
-- Each step lists the stores whose manager works at one of the stores of the step before.
thinning AS (
    SELECT 0 AS step, list(store_id) AS stores FROM store
    UNION ALL
    SELECT step + 1, (SELECT list(managed_store_id) FROM housed
                      WHERE managed_store_id IS NOT NULL AND list_contains(stores, store_id))
    FROM thinning
    WHERE step < (SELECT count(*) FROM store)
),
open_store AS (SELECT unnest(stores) FROM thinning WHERE step = (SELECT count(*) FROM store)),
staff_fate AS (
    SELECT staff_id AS id,
           CASE WHEN staff_id NOT IN (SELECT staff_id FROM housed) OR store_id NOT IN (FROM store) THEN 'orphan'
                WHEN store_id NOT IN (FROM open_store) THEN 'dependent' END AS action
    FROM staff
),
inventory_fate AS (
    SELECT inventory_id AS id,
           CASE WHEN film_id NOT IN (SELECT film_id FROM film) OR store_id NOT IN (FROM store) THEN 'orphan'
                WHEN store_id NOT IN (FROM open_store) THEN 'dependent' END AS action
    FROM inventory
),
renter_fate AS (
    SELECT customer_id AS id,
           CASE WHEN address_id NOT IN (SELECT address_id FROM address) OR store_id NOT IN (FROM store) THEN 'orphan'
                WHEN store_id NOT IN (FROM open_store) THEN 'dependent' END AS action
    FROM renter
),
linked_rental AS (
    SELECT rental.*,
           CASE WHEN copy.id IS NULL OR payer.id IS NULL OR clerk.id IS NULL THEN 'orphan'
                WHEN coalesce(copy.action, payer.action, clerk.action) IS NOT NULL THEN 'dependent' END AS broken
    FROM rental
    LEFT JOIN inventory_fate copy ON copy.id = inventory_id
    LEFT JOIN renter_fate payer ON payer.id = customer_id
    LEFT JOIN staff_fate clerk ON clerk.id = staff_id
),
rental_fate AS (
    SELECT rental_id AS id, coalesce(broken, if(rental_id > min(rental_id) OVER alike, 'duplicate', NULL)) AS action
    FROM linked_rental
    WINDOW alike AS (PARTITION BY rental_date, inventory_id, customer_id, broken)
),
payment_fate AS (
    SELECT payment_id AS id,
           CASE WHEN payer.id IS NULL OR clerk.id IS NULL THEN 'orphan'
                WHEN coalesce(payer.action, clerk.action) IS NOT NULL THEN 'dependent'
                WHEN rental_id IS NOT NULL AND (loan.id IS NULL OR loan.action IS NOT NULL) THEN 'detached'
           END AS action
    FROM payment
    LEFT JOIN renter_fate payer ON payer.id = customer_id
    LEFT JOIN staff_fate clerk ON clerk.id = staff_id
    LEFT JOIN rental_fate loan ON loan.id = rental_id
)
FROM (
    SELECT 'film_actor' AS table_name, actor_id || '|' || film_id AS row_key, 'orphan' AS action
    FROM film_actor
    WHERE actor_id NOT IN (SELECT actor_id FROM actor) OR film_id NOT IN (SELECT film_id FROM film)
    UNION ALL SELECT 'staff', id::VARCHAR, action FROM staff_fate
    UNION ALL SELECT 'inventory', id::VARCHAR, action FROM inventory_fate
    UNION ALL SELECT 'renter', id::VARCHAR, action FROM renter_fate
    UNION ALL SELECT 'rental', id::VARCHAR, action FROM rental_fate
    UNION ALL SELECT 'payment', id::VARCHAR, action FROM payment_fate
)
WHERE action IS NOT NULL
