SELECT export_id, file_seq, asset, channel, header, matched_by FROM {{mapped_columns}}
