SELECT export_id, file_seq, row_seq, asset FROM {{parsed_lines}}
