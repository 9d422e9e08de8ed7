WITH blocked AS (
    SELECT DISTINCT bad_text FROM invalid_values WHERE list_name = 'alert' AND bad_text IS NOT NULL
)
SELECT bad_text,
       (SELECT count(*) FROM alert_rows WHERE code = bad_text) AS n_dropped,
       (SELECT count(*) FROM alert_rows
        WHERE code NOT IN (FROM blocked)
          AND bad_text IN (alert_type, alert_source, severity, description)) AS n_blanked,
       (SELECT count(*) FROM stored_alerts
        WHERE bad_text IN (alert_type, alert_source, code, severity, description)) AS n_stored
FROM blocked
