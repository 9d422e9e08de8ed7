SELECT DISTINCT ON (asset) asset, model, task, smh, total_fuel, service_date,
       target_smh, target_fuel
FROM {{engine_models}}
LEFT JOIN {{first_record_per_asset}} USING (asset)
LEFT JOIN service_plans USING (model, task)
ORDER BY plan_id
