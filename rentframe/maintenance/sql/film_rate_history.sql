WITH step AS (
    SELECT film_id, place, rental_rate, if(place[1] = 1, last_update, NULL) AS valid_from
    FROM (${film_events})
    QUALIFY place = max(place) OVER (PARTITION BY film_id, place[1:2])
),
turn AS (FROM step QUALIFY rental_rate IS DISTINCT FROM lag(rental_rate) OVER (PARTITION BY film_id ORDER BY place))
SELECT film_id, (count(rental_rate) OVER history)::INTEGER AS version, rental_rate, valid_from,
       lead(valid_from) OVER history AS valid_to
FROM turn
WINDOW history AS (PARTITION BY film_id ORDER BY place)
QUALIFY rental_rate IS NOT NULL
