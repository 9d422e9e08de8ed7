SELECT export_id, file_seq, row_seq, asset, ts FROM {{parsed_lines}}
