SELECT asset, channel, min(ts) AS first_ts, max(ts) AS last_ts, reading, count(*) AS n
FROM (
    SELECT *, row_number() OVER (PARTITION BY asset, channel ORDER BY ts)
              - row_number() OVER (PARTITION BY asset, channel, reading ORDER BY ts) AS run
    FROM {{channel_readings}}
    WHERE is_running AND reading IS NOT NULL
      AND channel NOT IN ('smh', 'total_fuel', 'latitude', 'longitude', 'vessel_speed', 'heading')
)
GROUP BY asset, channel, reading, run
HAVING count(*) >= 12
