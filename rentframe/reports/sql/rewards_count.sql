SELECT count(*) AS count_rewardees
FROM (SELECT customer_id FROM payment
      WHERE date_trunc('month', payment_date) = DATE '2024-07-01'
      GROUP BY customer_id
      HAVING count(*) > 2 AND sum(amount) > 10)
