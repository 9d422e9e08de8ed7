SELECT asset, parameter, band_low, model, mean,
       count(*) OVER peers AS n_peers, avg(mean) OVER peers AS peer_mean
FROM (
    SELECT asset, parameter, band_low, model, avg(reading) AS mean
    FROM {{parameter_readings}} JOIN {{engine_models}} USING (asset)
    WHERE load_pct IS NOT NULL AND reading IS NOT NULL AND model IS NOT NULL
    GROUP BY ALL
)
WINDOW peers AS (
    PARTITION BY model, parameter, band_low
    ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING EXCLUDE CURRENT ROW
)
