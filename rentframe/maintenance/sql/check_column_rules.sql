WITH cell AS (${line_cells})
SELECT line_no, column_name, target_table, rule, text AS bad_value FROM cell WHERE rule IS NOT NULL
UNION
SELECT line_no, '*', target_table, 'shape', NULL FROM load_row ANTI JOIN cell USING (line_no)
