WITH entry AS (
    SELECT customer_id, DATE '2025-01-01' - entry_time::DATE AS age,
           greatest(amount, 0) AS charge, greatest(-amount, 0) AS paid
    FROM (${customer_ledger})
),
unpaid AS (
    SELECT customer_id,
           greatest(sum(charge - paid), 0) AS any_age,
           greatest(sum(if(age > 30, charge, 0) - paid), 0) AS over_30,
           greatest(sum(if(age > 60, charge, 0) - paid), 0) AS over_60,
           greatest(sum(if(age > 90, charge, 0) - paid), 0) AS over_90
    FROM entry
    WHERE age > 0
    GROUP BY customer_id
)
SELECT customer_id,
       any_age::DECIMAL(18, 2) AS balance,
       (any_age - over_30)::DECIMAL(18, 2) AS days_1_30,
       (over_30 - over_60)::DECIMAL(18, 2) AS days_31_60,
       (over_60 - over_90)::DECIMAL(18, 2) AS days_61_90,
       over_90::DECIMAL(18, 2) AS days_over_90
FROM unpaid
WHERE any_age > 0
