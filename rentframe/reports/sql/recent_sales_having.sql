SELECT o_custkey, sum(o_totalprice) AS recent_sales, count(*) AS order_count
FROM orders
WHERE o_orderdate > TIMESTAMP '2001-06-03' AND o_orderdate <= TIMESTAMP '2001-07-01' AND isfinite(o_totalprice)
GROUP BY 1
HAVING recent_sales > 5000
