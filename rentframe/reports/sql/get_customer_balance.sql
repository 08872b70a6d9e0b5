WITH charge AS (SELECT * FROM (${charged_rentals}) WHERE rental_date <= TIMESTAMP '2024-07-01'),
fees AS (SELECT customer_id, sum(rental_rate) AS rent, sum(late_days) AS late FROM charge GROUP BY 1),
taken AS (SELECT customer_id, sum(amount) AS money FROM payment WHERE payment_date <= TIMESTAMP '2024-07-01' GROUP BY 1)
SELECT customer_id, coalesce(rent, 0)::DECIMAL(18, 2) AS rent_fees, coalesce(late, 0)::DECIMAL(18, 2) AS late_fees,
       coalesce(money, 0)::DECIMAL(18, 2) AS paid, (rent_fees + late_fees - paid)::DECIMAL(18, 2) AS balance
FROM renter LEFT JOIN fees USING (customer_id) LEFT JOIN taken USING (customer_id)
