SELECT asset, max(smh) AS last_smh, max(total_fuel) AS last_fuel, max(ts) AS last_ts
FROM engine_history
WHERE ts IS NOT NULL
GROUP BY asset
