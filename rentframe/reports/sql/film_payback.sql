WITH stock AS (
    SELECT film_id, title, count(*) AS copies, sum(replacement_cost)::DECIMAL(18, 2) AS cost
    FROM film JOIN inventory USING (film_id)
    GROUP BY 1, 2
),
sale AS (
    SELECT film_id, amount, payment_date::DATE AS sales_date,
           sum(amount) OVER (PARTITION BY film_id ORDER BY payment_date::DATE) AS earned
    FROM (${copy_payments})
)
SELECT *,
       (SELECT coalesce(sum(amount), 0) FROM sale WHERE film_id = stock.film_id)::DECIMAL(18, 2) AS total_sales,
       (SELECT min(sales_date) FROM sale WHERE film_id = stock.film_id AND earned >= cost) AS paid_back_on
FROM stock
