SELECT table_schema, table_name, count(index_name) AS num_indexes
FROM index_catalog SEMI JOIN (FROM index_catalog WHERE table_type = 'BASE TABLE') USING (table_schema, table_name)
GROUP BY ALL
ORDER BY ALL
