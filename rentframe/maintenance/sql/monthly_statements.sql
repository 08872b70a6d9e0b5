WITH entry AS (
    SELECT customer_id, date_trunc('month', rental_date) AS booked, rental_rate + late_days AS charge, 0 AS amount
    FROM (${charged_rentals})
    UNION ALL
    SELECT customer_id, date_trunc('month', payment_date), 0, amount FROM payment
)
SELECT customer_id, statement_month,
       coalesce(sum(charge - amount) FILTER (booked < statement_month), 0)::DECIMAL(18, 2) AS opening_balance,
       coalesce(sum(charge) FILTER (booked = statement_month), 0)::DECIMAL(18, 2) AS charges,
       coalesce(sum(amount) FILTER (booked = statement_month), 0)::DECIMAL(18, 2) AS paid,
       coalesce(sum(charge - amount) FILTER (booked <= statement_month), 0)::DECIMAL(18, 2) AS closing_balance
FROM (SELECT customer_id, (DATE '2023-01-01' + to_months(unnest(range(24))::INTEGER))::DATE AS statement_month
      FROM renter)
LEFT JOIN entry USING (customer_id)
GROUP BY 1, 2
