WITH months AS (
    SELECT asset, date_trunc('month', ts)::DATE AS month,
           max(ts) AS last_ts, arg_max(smh, ts) AS last_smh
    FROM engine_history
    WHERE ts IS NOT NULL AND smh IS NOT NULL
    GROUP BY ALL
)
SELECT asset, month,
       (SELECT median(smh_used) FROM {{daily_counter_usage}} d
        WHERE d.asset = months.asset AND usage_date < month) AS predicted_by_day,
       epoch(last_ts - lag(last_ts) OVER by_month) / 86400 AS elapsed_days,
       (last_smh - lag(last_smh) OVER by_month) / elapsed_days AS actual_by_day
FROM months
WINDOW by_month AS (PARTITION BY asset ORDER BY month)
QUALIFY elapsed_days IS NOT NULL
