WITH RECURSIVE walk (film_id, current_id, reached, moves) AS (
    SELECT film_id, film_id, NULL::BIGINT, 0::BIGINT FROM film
    UNION ALL
    SELECT film_id, arg_min_null(if(op = 'update', new_film_id, NULL), seq), min(seq), moves + 1
    FROM walk JOIN film_change ON old_film_id = current_id
    WHERE (reached IS NULL OR seq > reached) AND (op = 'delete' OR (op = 'update' AND new_film_id <> old_film_id))
    GROUP BY film_id, moves
)
SELECT film_id, current_id AS final_film_id, moves - if(current_id IS NULL, 1, 0) AS id_changes,
       current_id IS NULL AS deleted
FROM walk
QUALIFY moves = max(moves) OVER (PARTITION BY film_id)
