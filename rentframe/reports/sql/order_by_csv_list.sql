SELECT customer_id, first_name, last_name, list_position(string_split('3,1,2', ','), customer_id::VARCHAR) AS orderby
FROM renter
WHERE orderby IS NOT NULL
ORDER BY orderby
