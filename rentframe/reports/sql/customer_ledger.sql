WITH charge AS (${charged_rentals}),
entry AS (
    SELECT customer_id, 'rental' AS kind, 1 AS turn, rental_id AS source_id, rental_date AS entry_time,
           rental_rate AS amount
    FROM charge
    UNION ALL
    SELECT customer_id, 'late_fee', 2, rental_id, return_date, late_days FROM charge WHERE late_days > 0
    UNION ALL
    SELECT customer_id, 'payment', 3, payment_id, payment_date, -amount FROM payment
)
SELECT customer_id, kind, source_id, entry_time, amount::DECIMAL(18, 2) AS amount,
       sum(entry.amount) OVER (PARTITION BY customer_id ORDER BY entry_time, turn, source_id)::DECIMAL(18, 2)
           AS running_balance
FROM entry
