SELECT asset, channel AS counter, ts, CASE
    WHEN reading < prev_reading THEN 'decrease'
    WHEN channel = 'smh' AND reading - prev_reading > epoch(ts - prev_ts) / 3600 + 1 THEN 'jump'
END AS anomaly, reading, prev_ts, prev_reading
FROM (
    SELECT *, lag(ts) OVER in_time AS prev_ts, lag(reading) OVER in_time AS prev_reading
    FROM {{channel_readings}}
    WHERE channel IN ('smh', 'total_fuel') AND reading IS NOT NULL
    WINDOW in_time AS (PARTITION BY asset, channel ORDER BY ts)
)
WHERE anomaly IS NOT NULL
