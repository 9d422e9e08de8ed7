WITH next_services AS (
    SELECT DISTINCT ON (asset) asset, due AS next_due, task AS next_task, counter AS due_by
    FROM {{counter_due_dates}}
    WHERE due IS NOT NULL
    ORDER BY due, plan_id, counter
)
SELECT asset, model, last_ts, next_due, next_task, due_by,
       (SELECT count(*) FROM {{trend_report}} t
        WHERE t.asset = engines.asset AND t.month = date_trunc('month', last_ts)
          AND status IN ('above', 'below')) AS n_drifting,
       (SELECT count(*) FROM stored_alerts a
        WHERE a.asset = engines.asset AND severity = 'High'
          AND ts > (SELECT max(ts) - INTERVAL 30 DAY FROM stored_alerts)) AS n_high_alerts
FROM {{engine_models}} engines
LEFT JOIN {{latest_counters}} USING (asset)
LEFT JOIN next_services USING (asset)
