SELECT output_name, asset, count(*) AS n_rows
FROM (
    SELECT 'forecast' AS output_name, asset FROM {{maintenance_forecast}}
    UNION ALL SELECT 'baseline', asset FROM {{trend_baseline_stats}}
    UNION ALL SELECT 'monthly', asset FROM {{trend_monthly_stats}}
    UNION ALL SELECT 'status', asset FROM {{trend_report}}
)
GROUP BY ALL
