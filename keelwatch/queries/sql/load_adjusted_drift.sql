SELECT asset, month, parameter, count(*) AS n,
       avg(reading) AS monthly_mean, avg(usual) AS expected_mean,
       CASE WHEN monthly_mean - expected_mean > 0.1 * abs(expected_mean) THEN 'above'
            WHEN expected_mean - monthly_mean > 0.1 * abs(expected_mean) THEN 'below'
            ELSE 'within' END AS status
FROM (
    SELECT *, avg(reading) OVER (PARTITION BY asset, parameter, band_low) AS usual
    FROM {{parameter_readings}}
    WHERE load_pct IS NOT NULL AND reading IS NOT NULL
)
GROUP BY asset, month, parameter
