WITH line AS (
    SELECT *, try_cast(cell['payment_id'] AS BIGINT) AS given
    FROM (${valid_lines})
    WHERE target_table = 'payment'
      AND try_cast(cell['customer_id'] AS BIGINT) IN (SELECT customer_id FROM renter)
      AND try_cast(cell['staff_id'] AS BIGINT) IN (SELECT staff_id FROM staff)
      AND (cell['rental_id'] IS NULL OR try_cast(cell['rental_id'] AS BIGINT) IN (SELECT rental_id FROM rental))
),
start AS (SELECT coalesce(max(payment_id), 0) FROM (SELECT payment_id FROM payment UNION ALL SELECT given FROM line))
SELECT line_no,
       coalesce(given, (FROM start) + count(*) FILTER (given IS NULL) OVER (ORDER BY line_no)) AS payment_id,
       cell['customer_id']::BIGINT AS customer_id,
       cell['staff_id']::BIGINT AS staff_id,
       cell['rental_id']::BIGINT AS rental_id,
       cell['amount']::DECIMAL(5, 2) AS amount,
       cell['payment_date']::TIMESTAMP AS payment_date,
       if(map_contains(cell, 'last_update'), cell['last_update']::TIMESTAMP, received_at) AS last_update,
       given IS NULL AS id_assigned
FROM line
WHERE NOT EXISTS (FROM payment WHERE payment.payment_id = given)
  AND NOT EXISTS (FROM line earlier WHERE earlier.given = line.given AND earlier.line_no < line.line_no)
