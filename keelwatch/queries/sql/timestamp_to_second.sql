SELECT export_id, unit_name, sample_time, date_trunc('second', sample_time) AS ts FROM alert_rows
