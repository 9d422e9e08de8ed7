-- For each asset, plan row and counter, what remains and when it is used up.
SELECT asset, model, plan_id, task, task_type, counter, rate, last_ts, target,
       CASE WHEN target > 0
            THEN abs(cycle_position - target * trunc(cycle_position / target) - target)
       END AS remaining,
       last_ts::DATE - DATE '2025-01-01' + trunc(remaining / rate) AS days_ahead,
       CASE WHEN abs(days_ahead) <= 17800 THEN DATE '2025-01-01' + days_ahead::INT END AS due
FROM {{counter_cycles}}
JOIN {{service_schedule_shift}} USING (asset, counter)
JOIN {{plan_intervals}} USING (model, counter)
