SELECT staff.store_id AS taking_store_id, sale.store_id AS owning_store_id,
       count(*) AS num_payments, sum(amount)::DECIMAL(18, 2) AS total_sales
FROM (${copy_payments}) sale JOIN staff USING (staff_id)
WHERE staff.store_id <> sale.store_id
GROUP BY 1, 2
