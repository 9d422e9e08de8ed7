WITH steps AS (
    SELECT *, lead(ts) OVER in_time AS next_ts, lead(reading) OVER in_time AS next_reading
    FROM {{channel_readings}}
    WHERE channel IN ('load_pct', 'rpm', 'fuel_rate') AND reading IS NOT NULL
    WINDOW in_time AS (PARTITION BY asset, channel ORDER BY ts)
)
SELECT asset, channel, ts AS grid_ts, reading, true AS is_measured
FROM steps
WHERE ts = time_bucket(INTERVAL 15 MINUTE, ts)
UNION ALL
SELECT asset, channel, grid_ts,
       reading + (next_reading - reading) * epoch(grid_ts - ts) / epoch(next_ts - ts), false
FROM (
    SELECT *, time_bucket(INTERVAL 15 MINUTE, ts) + to_minutes(unnest([15, 30, 45, 60])) AS grid_ts
    FROM steps
    WHERE epoch(next_ts - ts) <= 3600
)
WHERE grid_ts < next_ts
