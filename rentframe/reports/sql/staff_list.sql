SELECT staff_id AS ID, first_name || ' ' || last_name AS name, address.address, postal_code AS "zip code", phone,
       city, country, store_id AS SID
FROM staff JOIN address USING (address_id)
WHERE city IS NOT NULL AND country IS NOT NULL
