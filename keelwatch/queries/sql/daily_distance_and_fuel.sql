WITH legs AS (
    SELECT asset, ts, epoch(lead(ts) OVER in_time - ts) AS span,
           lead(total_fuel) OVER in_time - total_fuel AS rise,
           radians(latitude) AS lat_a, radians(lead(latitude) OVER in_time) AS lat_b,
           radians(lead(longitude) OVER in_time - longitude) AS east,
           2 * 6371 * asin(sqrt(least(
               1, sin((lat_b - lat_a) / 2) ** 2 + cos(lat_a) * cos(lat_b) * sin(east / 2) ** 2
           ))) AS leg_km
    FROM engine_history
    WHERE ts IS NOT NULL AND latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180
    WINDOW in_time AS (PARTITION BY asset ORDER BY ts)
)
SELECT asset, ts::DATE AS sample_date, count(*) AS n_legs, sum(leg_km) AS km,
       sum(rise) FILTER (rise >= 0) AS fuel_litres,
       CASE WHEN sum(leg_km) FILTER (rise >= 0) >= 1
            THEN fuel_litres / sum(leg_km) FILTER (rise >= 0) END AS litres_per_km
FROM legs
WHERE span <= 3600
GROUP BY asset, sample_date
