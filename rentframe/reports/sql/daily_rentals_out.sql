WITH calendar AS (
    SELECT store_id, DATE '2023-01-01' + unnest(range(731))::INTEGER AS stock_date
    FROM (SELECT DISTINCT store_id FROM inventory)
)
SELECT calendar.*, count(rental_id) AS rentals_out
FROM calendar
LEFT JOIN (rental JOIN inventory USING (inventory_id))
    ON inventory.store_id = calendar.store_id
    AND rental_date::DATE <= stock_date AND coalesce(return_date::DATE, DATE 'infinity') > stock_date
GROUP BY ALL
