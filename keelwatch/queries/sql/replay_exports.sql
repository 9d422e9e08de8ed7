-- A row stays if it outlives the cut of every export after the one that brought it.
WITH samples AS {{clean_log_samples}},
cuts AS (
    SELECT export_id, greatest(
        (SELECT max(ts) FROM engine_history),
        (SELECT max(ts) FROM samples WHERE samples.export_id < exports.export_id)
    ) - INTERVAL 180 DAY AS cutoff
    FROM (SELECT DISTINCT export_id FROM log_rows) exports
)
SELECT * EXCLUDE (exh_diff, cyl_spread)
FROM {{stream_telemetry_upsert}} merged
WHERE NOT EXISTS (
    SELECT 1 FROM cuts WHERE ts < cutoff AND coalesce(cuts.export_id > merged.export_id, true)
)
