WITH stated AS (
    SELECT try_cast(cell['customer_id'] AS BIGINT) AS customer_id, try_cast(cell['store_id'] AS BIGINT) AS store_id,
           cell['first_name'] AS first_name, cell['last_name'] AS last_name, cell['email'] AS email,
           try_cast(cell['address_id'] AS BIGINT) AS address_id, cell['active'] IS DISTINCT FROM '0' AS active,
           try_cast(cell['create_date'] AS TIMESTAMP) AS create_date, received_at AS last_update
    FROM (${valid_lines})
    WHERE target_table = 'renter' AND customer_id IS NOT NULL
    QUALIFY line_no = max(line_no) OVER (PARTITION BY customer_id)
),
different AS (SELECT * EXCLUDE (last_update) FROM stated EXCEPT SELECT * EXCLUDE (last_update) FROM renter)
SELECT *, if(customer_id IN (SELECT customer_id FROM renter), 'updated', 'inserted') AS action
FROM stated SEMI JOIN different USING (customer_id)
UNION ALL
SELECT *, 'kept' FROM renter ANTI JOIN different USING (customer_id)
