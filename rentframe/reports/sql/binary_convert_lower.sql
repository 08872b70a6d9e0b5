SELECT address_id, hex(city) AS binary_lower_hex,
       CASE WHEN city IS NOT NULL THEN coalesce(lower(array_to_string(
           [chr(('0x' || byte)::INTEGER) FOR byte IN regexp_extract_all(hex(city), '..')], '')), '') END
               AS converted_lower,
       strlen(city)::INTEGER AS byte_length, length(city)::INTEGER AS char_length
FROM address
