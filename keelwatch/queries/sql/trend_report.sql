SELECT month, asset, parameter, baseline_mean, monthly_mean, CASE
    WHEN monthly_mean IS NULL THEN 'no_data'
    WHEN monthly_mean > 1.1 * baseline_mean THEN 'above'
    WHEN monthly_mean < 0.9 * baseline_mean THEN 'below'
    ELSE 'within'
END AS status
FROM {{weighted_monthly_mean}} JOIN {{weighted_baseline_mean}} USING (asset, parameter)
