SELECT model, month,
       row_number() OVER (PARTITION BY model, month ORDER BY n_alerts DESC, code)::INT AS place,
       code, n_alerts, n_assets, n_alerts / sum(n_alerts) OVER (PARTITION BY model, month) AS share
FROM (
    SELECT model, date_trunc('month', ts)::DATE AS month, code,
           count(*) AS n_alerts, count(DISTINCT asset) AS n_assets
    FROM stored_alerts LEFT JOIN {{engine_models}} USING (asset)
    WHERE ts IS NOT NULL
    GROUP BY ALL
)
QUALIFY place <= 10
