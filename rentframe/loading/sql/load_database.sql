WITH filled AS (
    UNPIVOT (SELECT 'actor' AS t, count(*) AS n, count(COLUMNS(*)) FROM actor) ON COLUMNS(* EXCLUDE (t, n))
    UNION ALL UNPIVOT (SELECT 'address' AS t, count(*) AS n, count(COLUMNS(*)) FROM address)
        ON COLUMNS(* EXCLUDE (t, n))
    UNION ALL UNPIVOT (SELECT 'film' AS t, count(*) AS n, count(COLUMNS(*)) FROM film) ON COLUMNS(* EXCLUDE (t, n))
    UNION ALL UNPIVOT (SELECT 'film_actor' AS t, count(*) AS n, count(COLUMNS(*)) FROM film_actor)
        ON COLUMNS(* EXCLUDE (t, n))
    UNION ALL UNPIVOT (SELECT 'inventory' AS t, count(*) AS n, count(COLUMNS(*)) FROM inventory)
        ON COLUMNS(* EXCLUDE (t, n))
    UNION ALL UNPIVOT (SELECT 'payment' AS t, count(*) AS n, count(COLUMNS(*)) FROM payment)
        ON COLUMNS(* EXCLUDE (t, n))
    UNION ALL UNPIVOT (SELECT 'rental' AS t, count(*) AS n, count(COLUMNS(*)) FROM rental) ON COLUMNS(* EXCLUDE (t, n))
    UNION ALL UNPIVOT (SELECT 'renter' AS t, count(*) AS n, count(COLUMNS(*)) FROM renter) ON COLUMNS(* EXCLUDE (t, n))
    UNION ALL UNPIVOT (SELECT 'staff' AS t, count(*) AS n, count(COLUMNS(*)) FROM staff) ON COLUMNS(* EXCLUDE (t, n))
    UNION ALL UNPIVOT (SELECT 'film_text' AS t, count(*) AS n, count(COLUMNS(['film_id', 'title', 'description']))
        FROM film)
        ON COLUMNS(* EXCLUDE (t, n))
)
SELECT t AS table_name, name AS column_name, n AS row_count, n - value AS null_count FROM filled
