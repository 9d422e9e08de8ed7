SELECT asset, date_trunc('month', ts)::DATE AS month,
       regexp_extract(channel, '[0-9]+')::INT AS port,
       count(*) AS n,
       avg(reading - middle) AS mean_deviation,
       count(*) FILTER (reading = hottest) AS n_hottest,
       count(*) FILTER (reading = coldest) AS n_coldest
FROM (
    SELECT *, median(reading) OVER ports AS middle,
           max(reading) OVER ports AS hottest, min(reading) OVER ports AS coldest
    FROM {{extra_channel_readings}}
    WHERE channel LIKE 'Engine Exhaust Gas Port %'
    WINDOW ports AS (PARTITION BY asset, ts)
    QUALIFY count(*) OVER ports >= 2
)
GROUP BY ALL
