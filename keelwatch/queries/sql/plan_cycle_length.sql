SELECT asset, model,
       max(target_smh) FILTER (target_smh > 0) AS target_smh,
       max(target_fuel) FILTER (target_fuel > 0) AS target_fuel
FROM {{engine_models}} JOIN service_plans USING (model)
GROUP BY asset, model
