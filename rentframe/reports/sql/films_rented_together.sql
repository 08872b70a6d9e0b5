WITH taken AS (SELECT DISTINCT customer_id, rental_date, film_id FROM rental JOIN inventory USING (inventory_id)),
counted AS (SELECT *, count(*) OVER (PARTITION BY film_id) AS own FROM taken)
SELECT a.film_id AS film_id_a, b.film_id AS film_id_b, count(*) AS checkouts,
       count(*) * (SELECT count(DISTINCT (customer_id, rental_date)) FROM taken) / (a.own * b.own) AS lift
FROM counted a JOIN counted b USING (customer_id, rental_date)
WHERE a.film_id < b.film_id
GROUP BY a.film_id, b.film_id, a.own, b.own
HAVING checkouts >= 2
