SELECT asset, parameter, avg(reading) AS baseline_mean FROM {{parameter_readings}} GROUP BY ALL
