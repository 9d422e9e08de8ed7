SELECT asset, plan_id, task,
       max(remaining) FILTER (counter = 'smh') AS smh_remaining,
       max(remaining) FILTER (counter = 'total_fuel') AS fuel_remaining,
       max(due) FILTER (counter = 'smh') AS due_by_smh,
       max(due) FILTER (counter = 'total_fuel') AS due_by_fuel
FROM (
    SELECT *,
           if(record_id IS NULL, 0, service_reading - cycle_length * cycles - done_target) AS shift,
           meter - cycle_length * cycles - shift AS p,
           CASE WHEN target > 0 THEN abs(p - target * trunc(p / target) - target) END AS remaining,
           CASE WHEN remaining / rate < 1e6
                THEN (last_ts + to_seconds(round(remaining / rate * 86400)))::DATE END AS day,
           CASE WHEN abs(day - DATE '2025-01-01') <= 17800 THEN day END AS due
    FROM {{counter_cycles}} JOIN {{plan_intervals}} USING (model, counter)
)
GROUP BY ALL
