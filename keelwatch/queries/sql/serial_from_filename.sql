SELECT DISTINCT export_id, file_seq, file_name,
       nullif(regexp_extract(file_name, '([A-Za-z0-9]{8})[.][Cc][Ss][Vv]$', 1), '') AS asset
FROM log_rows
