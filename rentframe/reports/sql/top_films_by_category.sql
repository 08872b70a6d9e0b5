SELECT category, row_number() OVER (PARTITION BY category ORDER BY sum(amount) DESC, film_id)::INTEGER AS sales_rank,
       film_id, title, sum(amount)::DECIMAL(18, 2) AS total_sales
FROM (${copy_payments}) JOIN (${film_categories}) USING (film_id) JOIN film USING (film_id)
GROUP BY category, film_id, title
QUALIFY sales_rank <= 10
