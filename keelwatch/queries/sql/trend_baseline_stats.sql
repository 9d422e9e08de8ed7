SELECT asset, printf('%d.0-%d.0', band_low, band_low + 10) AS load_band,
       avg(reading) AS mean, median(reading) AS median, stddev_samp(reading) AS stddev,
       count(reading) AS n, parameter
FROM {{parameter_readings}}
GROUP BY ALL
