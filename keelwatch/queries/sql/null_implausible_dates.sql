SELECT asset, plan_id,
       max((abs(days_ahead) > 17800) IS TRUE) FILTER (counter = 'smh') AS smh_withheld,
       max((abs(days_ahead) > 17800) IS TRUE) FILTER (counter = 'total_fuel') AS fuel_withheld
FROM {{counter_due_dates}}
GROUP BY ALL
