SELECT * FROM engine_history
UNION ALL BY NAME
SELECT * EXCLUDE (export_id, file_seq, row_seq, is_child), export_id FROM {{clean_log_samples}}
