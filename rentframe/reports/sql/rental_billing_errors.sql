SELECT rental_id, rental.customer_id,
       (rental_rate + late_days)::DECIMAL(18, 2) AS due,
       coalesce(sum(amount), 0)::DECIMAL(18, 2) AS paid,
       CASE WHEN count(payment_id) = 0 THEN 'unpaid' WHEN paid > due THEN 'overpaid' ELSE 'underpaid' END AS problem
FROM (${charged_rentals}) rental LEFT JOIN payment USING (rental_id)
WHERE return_date IS NOT NULL
GROUP BY 1, 2, 3
HAVING paid <> due
