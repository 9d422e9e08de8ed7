-- Each plan row once per counter.
SELECT plan_id, model, task, task_type,
       unnest(['smh', 'total_fuel']) AS counter, unnest([target_smh, target_fuel]) AS target
FROM service_plans
