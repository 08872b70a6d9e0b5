SELECT if(open_rentals = 0, 'film_in_stock', 'film_not_in_stock') AS routine, inventory_id AS result_id, film_id,
       store_id
FROM (${copy_loans})
UNION ALL
SELECT 'rewards_report', customer_id, NULL, NULL
FROM (${rewarded_months}) JOIN renter USING (customer_id)
WHERE reward_month = DATE '2024-02-01'
