WITH steps AS (
    SELECT asset, ts, lead(total_fuel) OVER in_time - total_fuel AS rise,
           epoch(lead(ts) OVER in_time - ts) AS span
    FROM engine_history
    WHERE ts IS NOT NULL AND total_fuel IS NOT NULL
    WINDOW in_time AS (PARTITION BY asset ORDER BY ts)
    QUALIFY rise >= 0 AND span <= 3600
)
SELECT asset, ts, coalesce(fuel_rate, rise * 3600 / span) AS fuel_rate
FROM engine_history LEFT JOIN steps USING (asset, ts)
