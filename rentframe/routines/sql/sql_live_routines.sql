WITH loan AS (SELECT inventory_id, max(rental_date) AS lent FROM rental WHERE return_date IS NULL GROUP BY 1),
state AS (
    SELECT *, coalesce(lent >= TIMESTAMP '2024-12-01', false) AS stays_out
    FROM inventory LEFT JOIN loan USING (inventory_id)
)
SELECT film_id, store_id, count(*) - count(lent) AS in_stock_before, count(lent) AS out_before,
       count(*) FILTER (NOT stays_out) AS in_stock_after, count(*) FILTER (stays_out) AS out_after
FROM state
GROUP BY film_id, store_id
