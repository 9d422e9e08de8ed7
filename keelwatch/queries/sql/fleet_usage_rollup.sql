SELECT ['model_month', 'model', 'month', 'fleet'][grouping(model, month) + 1] AS level,
       model, month,
       count(DISTINCT asset) AS n_assets, count(*) AS n_days,
       sum(smh_used) AS run_hours, sum(fuel_used) AS fuel_litres,
       sum(fuel_used) FILTER (smh_used IS NOT NULL)
           / nullif(sum(smh_used) FILTER (fuel_used IS NOT NULL), 0) AS litres_per_hour
FROM (SELECT *, date_trunc('month', usage_date)::DATE AS month FROM {{daily_counter_usage}})
LEFT JOIN {{engine_models}} USING (asset)
GROUP BY CUBE (model, month)
HAVING count(*) > 0
