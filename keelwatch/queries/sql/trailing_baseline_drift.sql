SELECT asset, month, parameter, total / n AS monthly_mean,
       coalesce(sum(n) OVER earlier, 0)::BIGINT AS n_baseline,
       sum(total) OVER earlier / sum(n) OVER earlier AS baseline_mean,
       CASE WHEN n_baseline = 0 THEN 'no_baseline'
            WHEN monthly_mean - baseline_mean > 0.1 * abs(baseline_mean) THEN 'above'
            WHEN baseline_mean - monthly_mean > 0.1 * abs(baseline_mean) THEN 'below'
            ELSE 'within' END AS status
FROM (
    SELECT asset, month, parameter, sum(reading) AS total, count(*) AS n
    FROM {{parameter_readings}}
    WHERE reading IS NOT NULL
    GROUP BY ALL
)
WINDOW earlier AS (
    PARTITION BY asset, parameter ORDER BY month
    RANGE BETWEEN INTERVAL 6 MONTH PRECEDING AND INTERVAL 1 MONTH PRECEDING
)
