WITH earned AS (SELECT customer_id FROM (${rewarded_months}) WHERE reward_month = DATE '2024-07-01')
SELECT renter.*, (SELECT count(*) FROM earned) AS count_rewardees FROM renter SEMI JOIN earned USING (customer_id)
