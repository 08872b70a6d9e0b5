WITH valid AS (
    SELECT line_no, try_cast(cell['rental_id'] AS BIGINT) AS rental_id,
           try_cast(cell['rental_date'] AS TIMESTAMP) AS rental_date,
           try_cast(cell['inventory_id'] AS BIGINT) AS inventory_id,
           try_cast(cell['customer_id'] AS BIGINT) AS customer_id,
           try_cast(cell['staff_id'] AS BIGINT) AS staff_id
    FROM (${valid_lines})
    WHERE target_table = 'rental'
),
sound AS (
    FROM valid SEMI JOIN inventory USING (inventory_id) SEMI JOIN renter USING (customer_id)
    SEMI JOIN staff USING (staff_id)
),
free_id AS (
    FROM sound ANTI JOIN rental USING (rental_id)
    QUALIFY rental_id IS NULL OR line_no = min(line_no) OVER (PARTITION BY rental_id)
),
loaded AS (
    FROM free_id ANTI JOIN rental USING (rental_date, inventory_id, customer_id)
    QUALIFY line_no = min(line_no) OVER (PARTITION BY rental_date, inventory_id, customer_id)
)
SELECT DISTINCT line_no,
       CASE WHEN line_no NOT IN (SELECT line_no FROM valid) THEN 'invalid'
            WHEN line_no NOT IN (SELECT line_no FROM sound) THEN 'orphan'
            WHEN line_no NOT IN (SELECT line_no FROM free_id) THEN 'duplicate_id'
            WHEN line_no NOT IN (SELECT line_no FROM loaded) THEN 'duplicate_rental'
            ELSE 'loaded' END AS outcome
FROM load_row
WHERE target_table = 'rental'
