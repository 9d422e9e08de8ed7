SELECT asset, date_trunc('month', ts)::DATE AS month,
       count(code) AS n_alerts, count(*) FILTER (severity = 'High') AS n_high,
       max(smh) - min(smh) AS run_hours, 100 * n_alerts / nullif(run_hours, 0) AS alerts_per_100h
FROM (SELECT * FROM stored_alerts UNION ALL BY NAME SELECT asset, ts, smh FROM engine_history)
WHERE ts IS NOT NULL
GROUP BY asset, month
