WITH newcomer AS (
    SELECT customer_id, date_trunc('month', min(rental_date))::DATE AS first_month FROM rental GROUP BY 1
),
cohort AS (SELECT first_month, count(*) AS members FROM newcomer GROUP BY 1)
SELECT first_month, date_diff('month', first_month, rental_date)::INTEGER AS months_since,
       count(DISTINCT customer_id) AS customers, customers / members AS retained_share
FROM rental JOIN newcomer USING (customer_id) JOIN cohort USING (first_month)
GROUP BY 1, 2, members
