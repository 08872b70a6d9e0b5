SELECT customer_id, child_table, count(*) AS child_rows
FROM (SELECT customer_id, 'rental' AS child_table FROM rental UNION ALL SELECT customer_id, 'payment' FROM payment)
JOIN renter USING (customer_id)
WHERE NOT active
GROUP BY ALL
