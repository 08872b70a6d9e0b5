WITH entry AS (
    SELECT customer_id, rental_date AS booked_at, rental_rate + late_days AS amount FROM (${charged_rentals})
    UNION ALL
    SELECT customer_id, payment_date, -amount FROM payment
),
owed AS (
    SELECT customer_id AS holder_id, sum(amount) AS balance FROM entry WHERE booked_at <= TIMESTAMP '2025-01-01'
    GROUP BY 1
)
SELECT inventory_id, holder_id,
       CASE WHEN holder_id IS NOT NULL THEN coalesce(balance, 0)::DECIMAL(18, 2) END AS holder_balance
FROM (${copy_loans}) LEFT JOIN owed USING (holder_id)
WHERE open_rentals > 0
