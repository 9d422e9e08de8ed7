SELECT asset, plan_id,
       max(trunc(remaining / rate)) FILTER (counter = 'smh') AS smh_days,
       max(trunc(remaining / rate)) FILTER (counter = 'total_fuel') AS fuel_days,
       max(due) FILTER (counter = 'smh') AS due_by_smh,
       max(due) FILTER (counter = 'total_fuel') AS due_by_fuel
FROM {{counter_due_dates}}
GROUP BY ALL
