SELECT asset, ts::DATE AS usage_date, count(*) AS n_samples,
       max(smh) - min(smh) AS smh_used, max(total_fuel) - min(total_fuel) AS fuel_used
FROM engine_history
WHERE ts IS NOT NULL
GROUP BY ALL
