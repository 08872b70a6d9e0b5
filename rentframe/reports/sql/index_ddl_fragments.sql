SELECT table_schema, table_name, index_name, seq_in_index,
       if(seq_in_index = 1, format('ALTER TABLE {} ADD INDEX {} (', table_name, index_name), ', ')
       || column_name
       || if(lead(seq_in_index) OVER (PARTITION BY table_schema, table_name,
           index_name ORDER BY seq_in_index) IS NULL, ');', '')
           AS index_creation_statement
FROM index_catalog
WHERE index_name IS NOT NULL AND seq_in_index IS NOT NULL
ORDER BY ALL
