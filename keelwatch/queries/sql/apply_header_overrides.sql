SELECT * EXCLUDE (matched_by) FROM {{resolve_log_headers}} WHERE matched_by = 'rename'
