SELECT source_table, line_no, bool_or(present IS NOT NULL AND parsed IS NULL) AS unparsable,
       map(list(column_name), list(parsed)) AS cell
FROM _cells
GROUP BY ALL
