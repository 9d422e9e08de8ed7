SELECT asset, 'both' AS counter, CASE
    WHEN last_ts IS NULL THEN 'no_telemetry'
    WHEN NOT EXISTS (SELECT 1 FROM service_plans p WHERE p.model = engines.model) THEN 'no_plan'
    WHEN last_smh IS NULL AND last_fuel IS NULL THEN 'no_counters'
END AS reason
FROM {{engine_models}} engines LEFT JOIN {{asset_usage_profile}} USING (asset)
WHERE reason IS NOT NULL
UNION ALL
SELECT asset, counter, CASE
    WHEN coalesce(rate, 0) = 0 THEN 'no_usage'
    WHEN shifts.cycle_length IS NULL THEN 'no_interval'
    ELSE 'bad_service'
END
FROM {{service_schedule_shift}} shifts JOIN {{counter_cycles}} USING (asset, counter)
WHERE cycle_position IS NULL
