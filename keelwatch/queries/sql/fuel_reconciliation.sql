SELECT asset, date_trunc('month', ts)::DATE AS month, count(*) AS n_steps, sum(span) AS hours,
       sum(span * mean_rate) AS litres_by_rate, sum(rise) AS litres_by_counter,
       sum(rise) / nullif(sum(span * mean_rate), 0) AS ratio
FROM (
    SELECT asset, ts, epoch(lead(ts) OVER in_time - ts) / 3600 AS span,
           (lead(fuel_rate) OVER in_time + fuel_rate) / 2 AS mean_rate,
           lead(total_fuel) OVER in_time - total_fuel AS rise
    FROM engine_history
    WHERE ts IS NOT NULL AND fuel_rate IS NOT NULL AND total_fuel IS NOT NULL
    WINDOW in_time AS (PARTITION BY asset ORDER BY ts)
)
WHERE span <= 1
GROUP BY ALL
