SELECT * FROM {{alert_csv_export}} ORDER BY asset, ts NULLS FIRST
