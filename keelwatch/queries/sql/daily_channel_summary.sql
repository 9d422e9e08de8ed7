SELECT asset, ts::DATE AS sample_date, channel,
       count(reading) AS n, count(*) - count(reading) AS n_missing,
       min(reading) AS lowest, max(reading) AS highest, avg(reading) AS mean,
       arg_max(reading, ts) FILTER (reading IS NOT NULL) AS latest
FROM {{channel_readings}}
GROUP BY ALL
