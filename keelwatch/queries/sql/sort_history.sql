SELECT * EXCLUDE (line_no) FROM {{history_csv_export}} ORDER BY line_no
