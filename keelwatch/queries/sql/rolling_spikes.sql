SELECT asset, ts, parameter, reading,
       avg(reading) OVER recent AS recent_mean, stddev_samp(reading) OVER recent AS recent_stddev
FROM {{parameter_readings}}
WHERE rpm > 0 AND load_pct IS NOT NULL AND reading IS NOT NULL
WINDOW recent AS (
    PARTITION BY asset, parameter, band_low ORDER BY ts ROWS BETWEEN 20 PRECEDING AND 1 PRECEDING
)
QUALIFY count(*) OVER recent = 20 AND abs(reading - recent_mean) > 4 * recent_stddev + 1e-6
