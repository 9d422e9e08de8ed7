-- For each asset that gets a forecast and each counter, all that its place in the cycle rests on.
WITH intervals AS {{plan_intervals}},
meters AS (
    SELECT asset, model, last_ts, unnest(['smh', 'total_fuel']) AS counter,
           unnest([last_smh, last_fuel]) AS meter, unnest([smh_by_day, fuel_by_day]) AS rate
    FROM {{asset_usage_profile}} JOIN {{engine_models}} USING (asset)
    WHERE last_smh IS NOT NULL OR last_fuel IS NOT NULL
),
longest AS (
    SELECT model, counter, max(target) FILTER (target > 0) AS cycle_length
    FROM intervals
    GROUP BY ALL
),
services AS (SELECT DISTINCT ON (asset) * FROM service_records ORDER BY record_id),
tasks AS (SELECT DISTINCT ON (model, counter, task) * FROM intervals ORDER BY plan_id)
SELECT meters.*, cycle_length, record_id, target AS done_target,
       CASE WHEN rate <> 0 THEN trunc(meter / cycle_length)::BIGINT END AS cycles,
       if(counter = 'smh', smh, total_fuel) AS recorded,
       CASE WHEN coalesce(recorded, 0) <> 0 OR service_date IS NULL THEN recorded
            WHEN rate <> 0 THEN meter - rate * (epoch(last_ts - service_date::TIMESTAMP) / 86400)
       END AS service_reading
FROM meters
JOIN longest USING (model, counter)
LEFT JOIN services USING (asset)
LEFT JOIN tasks USING (model, counter, task)
