WITH lines AS ${export_lines}
SELECT line_id, status, * EXCLUDE (line_id, status, source_file, sent, reason) FROM lines WHERE reason IS NULL
UNION ALL BY NAME
SELECT line_id, status FROM lines WHERE reason IS NOT NULL
