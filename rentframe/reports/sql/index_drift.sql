WITH base AS (FROM index_catalog WHERE table_type = 'BASE TABLE'),
model AS (FROM base WHERE table_schema = 'head_office'),
branch AS (FROM base WHERE table_schema <> 'head_office' AND table_name IN (SELECT table_name FROM model)),
expected AS (
    SELECT DISTINCT branch.table_schema, table_name, model.index_name, model.seq_in_index, model.column_name
    FROM branch JOIN model USING (table_name)
    WHERE model.index_name IS NOT NULL
),
found AS (FROM branch WHERE index_name IS NOT NULL)
SELECT coalesce(e.table_schema, f.table_schema) AS table_schema,
       coalesce(e.table_name, f.table_name) AS table_name,
       coalesce(e.index_name, f.index_name) AS index_name,
       coalesce(e.seq_in_index, f.seq_in_index) AS seq_in_index,
       CASE WHEN f.index_name IS NULL THEN 'missing'
            WHEN e.index_name IS NULL THEN 'extra'
            ELSE 'other column' END AS problem,
       e.column_name AS expected_column,
       f.column_name AS found_column
FROM expected e
FULL JOIN found f
    ON e.table_schema = f.table_schema AND e.table_name = f.table_name AND e.index_name = f.index_name
    AND e.seq_in_index IS NOT DISTINCT FROM f.seq_in_index
WHERE e.index_name IS NULL OR f.index_name IS NULL OR e.column_name IS DISTINCT FROM f.column_name
