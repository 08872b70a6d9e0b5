SELECT category, payment_date::DATE AS sales_date, count(*) AS num_payments, sum(amount)::DECIMAL(18, 2) AS total_sales,
       count(*) FILTER (last_update < TIMESTAMP '2024-07-01') NOT IN (0, count(*)) AS revised
FROM (${copy_payments}) JOIN (${film_categories}) USING (film_id)
GROUP BY 1, 2
