SELECT indexed.table_name, indexed.index_name
FROM (SELECT DISTINCT table_name AS wanted FROM index_catalog
      WHERE table_schema = 'head_office' AND table_type = 'BASE TABLE')
LEFT JOIN index_catalog indexed ON indexed.table_name = wanted AND indexed.index_name IS NOT NULL
