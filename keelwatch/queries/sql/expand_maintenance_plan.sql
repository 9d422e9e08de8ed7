SELECT asset, plan_id, model, task, target_smh, target_fuel
FROM {{latest_counters}} JOIN {{engine_models}} USING (asset) JOIN service_plans USING (model)
WHERE last_smh IS NOT NULL OR last_fuel IS NOT NULL
