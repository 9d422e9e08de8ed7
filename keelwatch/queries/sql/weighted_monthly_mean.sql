SELECT asset, month, parameter, avg(reading) AS monthly_mean
FROM {{parameter_readings}}
GROUP BY ALL
