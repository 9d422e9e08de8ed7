SELECT ts, asset, code, description, severity, alert_source, alert_type FROM stored_alerts
