SELECT customer_id AS ID, first_name || ' ' || last_name AS name, address.address, postal_code AS "zip code", phone,
       city, country, CASE WHEN active THEN 'active' ELSE '' END AS notes, store_id AS SID
FROM renter JOIN address USING (address_id)
WHERE city IS NOT NULL AND country IS NOT NULL
