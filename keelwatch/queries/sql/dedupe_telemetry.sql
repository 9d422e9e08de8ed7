SELECT * EXCLUDE (export_id, file_seq, row_seq, is_child, readings), export_id
FROM {{latest_samples}}
