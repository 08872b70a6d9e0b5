WITH sale AS (
    SELECT store_id, year(payment_date)::INTEGER AS y, month(payment_date)::INTEGER AS m, amount FROM (${copy_payments})
)
SELECT level, store_id, y AS sales_year, m AS sales_month, count(*) AS num_payments,
       sum(amount)::DECIMAL(18, 2) AS total_sales
FROM (SELECT 'month' AS level, * FROM sale
      UNION ALL SELECT 'year', store_id, y, NULL, amount FROM sale
      UNION ALL SELECT 'store', store_id, NULL, NULL, amount FROM sale
      UNION ALL SELECT 'all', NULL, NULL, NULL, amount FROM sale)
GROUP BY ALL
