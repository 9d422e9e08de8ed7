SELECT asset, window_start, count(*) AS n_alerts, count(*) FILTER (severity = 'High') AS n_high,
       min(ts) AS first_ts, max(ts) AS last_ts
FROM (
    SELECT *, time_bucket(INTERVAL 15 MINUTE, ts) - to_minutes(unnest([0, 15, 30, 45]))
              AS window_start
    FROM stored_alerts
    WHERE ts IS NOT NULL
)
GROUP BY ALL
HAVING count(*) >= 5
