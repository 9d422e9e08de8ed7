WITH marked AS (
    SELECT *, (lag(rpm) OVER in_time > 0
               AND epoch(ts - lag(ts) OVER in_time) <= 3600) IS NOT TRUE AS starts
    FROM engine_history
    WHERE ts IS NOT NULL AND rpm IS NOT NULL
    WINDOW in_time AS (PARTITION BY asset ORDER BY ts)
)
SELECT asset, min(ts) AS start_ts, max(ts) AS end_ts, count(*) AS n_samples,
       avg(load_pct) AS mean_load, max(load_pct) AS max_load,
       max(total_fuel) - min(total_fuel) AS fuel_used
FROM (SELECT *, sum(starts::INT) OVER (PARTITION BY asset ORDER BY ts) AS spell FROM marked)
WHERE rpm > 0
GROUP BY asset, spell
