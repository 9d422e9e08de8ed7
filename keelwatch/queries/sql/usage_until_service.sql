SELECT asset, plan_id,
       max(remaining) FILTER (counter = 'smh') AS smh_remaining,
       max(remaining) FILTER (counter = 'total_fuel') AS fuel_remaining
FROM {{counter_due_dates}}
GROUP BY ALL
