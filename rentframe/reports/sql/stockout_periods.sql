WITH loan AS (
    SELECT film_id, store_id, inventory_id, rental_date, coalesce(return_date, TIMESTAMP 'infinity') AS back
    FROM rental JOIN inventory USING (inventory_id)
),
moment AS (SELECT DISTINCT film_id, store_id, unnest([rental_date, back]) AS instant FROM loan),
state AS (
    SELECT film_id, store_id, instant, copies,
           count(DISTINCT inventory_id) FILTER (rental_date <= instant AND instant < back) = copies AS bare
    FROM moment
    JOIN loan USING (film_id, store_id)
    JOIN (SELECT film_id, store_id, count(*) AS copies FROM inventory GROUP BY ALL) USING (film_id, store_id)
    GROUP BY 1, 2, 3, 4
),
turn AS (
    SELECT * FROM state QUALIFY bare <> lag(bare, 1, false) OVER (PARTITION BY film_id, store_id ORDER BY instant)
)
SELECT film_id, store_id, instant AS out_from,
       nullif(lead(instant) OVER (PARTITION BY film_id, store_id ORDER BY instant), TIMESTAMP 'infinity')
           AS out_until, copies
FROM turn
QUALIFY bare
