SELECT customer_id, group_id AS merged_into,
       (SELECT count(*) FROM rental WHERE rental.customer_id = account.customer_id) AS rentals_moved,
       (SELECT count(*) FROM payment WHERE payment.customer_id = account.customer_id) AS payments_moved
FROM (${duplicate_customer_groups}) account
WHERE customer_id <> group_id
