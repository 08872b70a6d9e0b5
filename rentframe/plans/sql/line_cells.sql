-- Each column of each load line of the right shape, with its text and the first rule that it breaks.
WITH declared (target_table, place, column_name, kind, nullable, has_default, low, high) AS (VALUES
    ('film', 1, 'film_id', 'integer', true, false, 1, NULL),
    ('film', 2, 'title', 'text', false, false, NULL, 128),
    ('film', 3, 'description', 'text', true, false, NULL, NULL),
    ('film', 4, 'release_year', 'integer', true, false, 1901, 2155),
    ('film', 5, 'language_name', 'text', true, false, NULL, 20),
    ('film', 6, 'original_language_name', 'text', true, false, NULL, 20),
    ('film', 7, 'rental_duration', 'integer', false, true, 0, 255),
    ('film', 8, 'rental_rate', 'decimal', false, true, -99.99, 99.99),
    ('film', 9, 'length', 'integer', true, false, 0, 65535),
    ('film', 10, 'replacement_cost', 'decimal', false, true, -999.99, 999.99),
    ('film', 11, 'rating', 'rating', true, true, NULL, NULL),
    ('film', 12, 'special_features', 'features', true, false, NULL, NULL),
    ('film', 13, 'last_update', 'time', false, true, NULL, NULL),
    ('renter', 1, 'customer_id', 'integer', true, false, 1, NULL),
    ('renter', 2, 'store_id', 'integer', false, false, 1, NULL),
    ('renter', 3, 'first_name', 'text', false, false, NULL, 45),
    ('renter', 4, 'last_name', 'text', false, false, NULL, 45),
    ('renter', 5, 'email', 'text', true, false, NULL, 50),
    ('renter', 6, 'address_id', 'integer', false, false, 1, NULL),
    ('renter', 7, 'active', 'boolean', false, true, NULL, NULL),
    ('renter', 8, 'create_date', 'time', false, false, NULL, NULL),
    ('renter', 9, 'last_update', 'time', true, true, NULL, NULL),
    ('rental', 1, 'rental_id', 'integer', true, false, 1, NULL),
    ('rental', 2, 'rental_date', 'time', false, false, NULL, NULL),
    ('rental', 3, 'inventory_id', 'integer', false, false, 1, NULL),
    ('rental', 4, 'customer_id', 'integer', false, false, 1, NULL),
    ('rental', 5, 'return_date', 'time', true, false, NULL, NULL),
    ('rental', 6, 'staff_id', 'integer', false, false, 1, NULL),
    ('rental', 7, 'last_update', 'time', false, true, NULL, NULL),
    ('payment', 1, 'payment_id', 'integer', true, false, 1, NULL),
    ('payment', 2, 'customer_id', 'integer', false, false, 1, NULL),
    ('payment', 3, 'staff_id', 'integer', false, false, 1, NULL),
    ('payment', 4, 'rental_id', 'integer', true, false, 1, NULL),
    ('payment', 5, 'amount', 'decimal', false, false, -999.99, 999.99),
    ('payment', 6, 'payment_date', 'time', false, false, NULL, NULL),
    ('payment', 7, 'last_update', 'time', true, true, NULL, NULL)
),
named AS (
    SELECT DISTINCT load_row.*, all_names, coalesce(column_names, all_names) AS given_names
    FROM load_row
    JOIN (SELECT target_table, list(column_name ORDER BY place) AS all_names FROM declared GROUP BY 1)
        USING (target_table)
),
cell AS (
    SELECT line_no, received_at, declared.*, list_contains(given_names, column_name) AS given,
           field_values[list_position(given_names, column_name)] AS text
    FROM named JOIN declared USING (target_table)
    WHERE len(given_names) = len(field_values)
      AND len(given_names) = len(list_distinct(given_names))
      AND list_has_all(all_names, given_names)
)
SELECT line_no, target_table, received_at, column_name, given, text,
       CASE
           WHEN text IS NULL THEN CASE WHEN NOT nullable AND (given OR NOT has_default) THEN 'required' END
           WHEN kind = 'integer' AND NOT regexp_full_match(text, '-?[0-9]{1,18}') THEN 'format'
           WHEN kind = 'decimal' AND NOT regexp_full_match(text, '-?[0-9]{1,18}([.][0-9][0-9]?)?') THEN 'format'
           WHEN kind = 'boolean' AND text NOT IN ('0', '1') THEN 'format'
           WHEN kind = 'time' AND NOT (
               regexp_full_match(text, '[1-9][0-9]{3}-[0-9][0-9]?-[0-9][0-9]? ([01][0-9]|2[0-3])(:[0-5][0-9]){2}')
               AND try_cast(text AS TIMESTAMP) IS NOT NULL) THEN 'format'
           WHEN kind IN ('integer', 'decimal') AND try_cast(text AS DECIMAL(20, 2)) NOT BETWEEN low AND high
               THEN 'range'
           WHEN kind = 'text' AND length(text) > high THEN 'length'
           WHEN kind = 'rating' AND text NOT IN ('G', 'PG', 'PG-13', 'R', 'NC-17') THEN 'domain'
           WHEN kind = 'features' AND text <> '' AND NOT list_has_all(
               ['Trailers', 'Commentaries', 'Deleted Scenes', 'Behind the Scenes'], string_split(text, ','))
                   THEN 'domain'
       END AS rule
FROM cell
