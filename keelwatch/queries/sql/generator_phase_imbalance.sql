WITH phases AS (
    SELECT *, CASE
        WHEN channel LIKE 'Generator Phase _ AC RMS Current [amps]' THEN 'current'
        WHEN channel LIKE 'Generator Phase _ Line-Neutral AC RMS Voltage [volts]' THEN 'voltage'
    END AS quantity
    FROM {{extra_channel_readings}}
)
SELECT asset, ts::DATE AS sample_date, quantity,
       count(*) AS n, avg(pct) AS mean_pct, max(pct) AS max_pct
FROM (
    SELECT asset, ts, quantity, avg(reading) AS mean,
           100 * greatest(max(reading) - mean, mean - min(reading)) / mean AS pct
    FROM phases
    WHERE quantity IS NOT NULL
    GROUP BY asset, ts, quantity
    HAVING count(*) = 3 AND mean > 0
)
GROUP BY ALL
