SELECT output_name, asset, count(*) AS n_rows, min(ts) AS first_ts, max(ts) AS last_ts
FROM (
    SELECT 'history' AS output_name, asset, ts FROM engine_history
    UNION ALL
    SELECT 'alerts', asset, ts FROM stored_alerts
)
GROUP BY ALL
