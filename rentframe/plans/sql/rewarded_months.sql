-- The months in which a customer id exceeded both minimums of the rewards scheme.
SELECT customer_id, date_trunc('month', payment_date)::DATE AS reward_month,
       count(*) AS num_payments, sum(amount)::DECIMAL(18, 2) AS total_amount
FROM payment
GROUP BY 1, 2
HAVING num_payments > 2 AND total_amount > 10
