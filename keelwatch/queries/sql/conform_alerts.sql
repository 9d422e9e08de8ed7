SELECT right(unit_name, 8) AS asset, date_trunc('second', sample_time) AS ts,
       alert_type, alert_source, code, severity, description
FROM alert_rows SEMI JOIN {{units_with_alerts}} USING (export_id, unit_name)
