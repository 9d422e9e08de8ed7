SELECT * EXCLUDE (export_id)
FROM {{stream_telemetry_upsert}}
WHERE export_id IS NOT NULL OR ts >= (SELECT max(ts) - INTERVAL 180 DAY FROM engine_history)
