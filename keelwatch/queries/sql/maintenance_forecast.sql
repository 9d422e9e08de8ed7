SELECT asset, plan_id, task, task_type,
       max(due) FILTER (counter = 'smh') AS due_by_smh,
       max(due) FILTER (counter = 'total_fuel') AS due_by_fuel,
       max(rate) FILTER (counter = 'smh') AS smh_by_day,
       max(rate) FILTER (counter = 'total_fuel') AS fuel_by_day
FROM {{counter_due_dates}}
GROUP BY ALL
