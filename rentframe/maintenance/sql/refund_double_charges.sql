WITH repeated AS (
    FROM payment
    WHERE amount > 0
    QUALIFY payment_id > min(payment_id) OVER (PARTITION BY customer_id, rental_id, amount, payment_date)
),
surplus AS (
    FROM repeated own
    QUALIFY row_number() OVER (PARTITION BY rental_id, if(rental_id IS NULL, customer_id, 0), amount ORDER BY payment_id)
        > (SELECT count(*) FROM payment
           WHERE amount = -own.amount AND rental_id IS NOT DISTINCT FROM own.rental_id
             AND (rental_id IS NOT NULL OR customer_id = own.customer_id))
)
SELECT (SELECT max(payment_id) FROM payment) + row_number() OVER (ORDER BY surplus.payment_id) AS payment_id,
       customer_id, staff_id, rental_id, -amount AS amount, payment_date, TIMESTAMP '2025-01-01' AS last_update
FROM surplus
