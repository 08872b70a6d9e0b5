WITH point AS (
    SELECT address_id, location.x AS x, location.y AS y FROM address
    WHERE isfinite(x) AND isfinite(y) AND NOT (x = 0 AND y = 0)
),
measured AS (
    SELECT customer_id, renter.store_id, managed_store_id,
           (home.x - shop.x) * (home.x - shop.x) + (home.y - shop.y) * (home.y - shop.y) AS square
    FROM renter JOIN point home USING (address_id), staff JOIN point shop ON shop.address_id = managed_address_id
    WHERE managed_store_id IS NOT NULL
)
SELECT customer_id, managed_store_id AS nearest_store_id, sqrt(square) AS distance,
       managed_store_id = store_id AS is_home_store
FROM measured
QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY square, managed_store_id) = 1
