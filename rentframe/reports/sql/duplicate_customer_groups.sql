WITH RECURSIVE account AS (
    SELECT customer_id, nullif(strip_accents(lower(trim(email, ' '))), '') AS email,
           (address_id, strip_accents(lower(trim(first_name, ' '))), strip_accents(lower(trim(last_name, ' ')))) AS name
    FROM renter
),
link AS (
    SELECT a.customer_id AS a, b.customer_id AS b FROM account a JOIN account b USING (email)
    UNION
    SELECT a.customer_id, b.customer_id FROM account a JOIN account b USING (name)
),
connected (customer_id, other) AS (
    SELECT customer_id, customer_id FROM renter
    UNION
    SELECT customer_id, b FROM connected JOIN link ON a = other
)
SELECT customer_id, min(other) AS group_id, count(*) AS group_size FROM connected GROUP BY 1
