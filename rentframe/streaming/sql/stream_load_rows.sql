SELECT line.target_table, line.received_at::DATE AS received_date, count(valid.line_no) AS staged_lines,
       count(*) - count(valid.line_no) AS quarantined_lines
FROM (SELECT DISTINCT line_no, target_table, received_at FROM load_row) line
LEFT JOIN (${valid_lines}) valid ON valid.line_no = line.line_no
GROUP BY 1, 2
