SELECT asset, plan_id, due_by_smh, due_by_fuel FROM {{maintenance_forecast}}
