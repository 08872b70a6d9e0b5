SELECT store_id, payment_date::DATE AS sales_date, count(*) AS num_payments, sum(amount)::DECIMAL(18, 2) AS total_sales
FROM (${copy_payments})
GROUP BY 1, 2
