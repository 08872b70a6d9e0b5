WITH cents AS (
    SELECT strftime(payment_date, '%B') AS payment_month, (sum(amount) * 100)::HUGEINT AS part,
           (SELECT nullif(sum(amount) * 100, 0)::HUGEINT FROM payment) AS whole
    FROM payment
    GROUP BY 1
)
SELECT payment_month, (part::BIGINT * 0.01)::DECIMAL(18, 2) AS month_total,
       ((sign(part * whole) * ((20000 * abs(part) + abs(whole)) // (2 * abs(whole))))::BIGINT * 0.01)::DECIMAL(18, 2)
           AS pct_of_total
FROM cents
