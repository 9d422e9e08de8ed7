SELECT DISTINCT export_id, file_seq, asset, is_child, headers FROM {{split_multi_engine_logs}}
