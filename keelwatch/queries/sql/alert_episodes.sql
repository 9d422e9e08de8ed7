WITH marked AS (
    SELECT *, coalesce(epoch(ts - lag(ts) OVER (PARTITION BY asset, code ORDER BY ts)) > 1800, true)
              AS starts
    FROM stored_alerts
    WHERE ts IS NOT NULL
)
SELECT asset, code, min(ts) AS start_ts, max(ts) AS end_ts, count(*) AS n_alerts,
       CASE WHEN bool_or(severity = 'High') THEN 'High'
            WHEN bool_or(severity = 'Medium') THEN 'Medium'
            WHEN bool_or(severity = 'Low') THEN 'Low' END AS worst_severity
FROM (SELECT *, sum(starts::INT) OVER (PARTITION BY asset, code ORDER BY ts) AS episode FROM marked)
GROUP BY asset, code, episode
