WITH point AS (
    SELECT address_id, location.x, location.y FROM address WHERE isfinite(location.x) AND isfinite(location.y)
)
SELECT staff_id AS manager_staff_id, managed_store_id AS store_id, point.address_id
FROM staff
JOIN point centre ON centre.address_id = managed_address_id
JOIN point ON point.x BETWEEN centre.x - 2 AND centre.x + 2 AND point.y BETWEEN centre.y - 1.5 AND centre.y + 1.5
WHERE managed_store_id IS NOT NULL
