WITH earned AS (
    SELECT *, 12 * year(reward_month) + month(reward_month)
              - row_number() OVER (PARTITION BY customer_id ORDER BY reward_month) AS run
    FROM (${rewarded_months}) SEMI JOIN renter USING (customer_id)
)
SELECT * EXCLUDE (run), row_number() OVER (PARTITION BY customer_id, run ORDER BY reward_month)::INTEGER AS streak
FROM earned
