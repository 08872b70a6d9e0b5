-- Each load line that breaks no rule, with its texts by column name.
SELECT line_no, target_table, received_at,
       map(list(column_name ORDER BY column_name) FILTER (given), list(text ORDER BY column_name) FILTER (given))
           AS cell
FROM (${line_cells})
GROUP BY 1, 2, 3
HAVING count(rule) = 0
