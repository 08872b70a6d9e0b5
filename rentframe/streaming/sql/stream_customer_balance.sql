SELECT customer_id, sum(charge)::DECIMAL(18, 2) AS charges, sum(amount)::DECIMAL(18, 2) AS paid,
       sum(charge - amount)::DECIMAL(18, 2) AS balance
FROM (SELECT customer_id, rental_rate + late_days AS charge, 0 AS amount FROM (${charged_rentals})
      UNION ALL SELECT customer_id, 0, 0 FROM rental
      UNION ALL SELECT customer_id, 0, amount FROM payment)
GROUP BY 1
