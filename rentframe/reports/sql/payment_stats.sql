SELECT customer_id, max(amount) AS max_amt, min(amount) AS min_amt,
       ((sign(sum(amount)) * (((abs(sum(amount)) * 2000000)::HUGEINT + count(*)) // (2 * count(*))))::BIGINT
           * 0.000001)::DECIMAL(9, 6) AS avg_amt,
       sum(amount)::DECIMAL(18, 2) AS tot_amt, count(*) AS num_payments
FROM payment
GROUP BY 1
ORDER BY 5 DESC
