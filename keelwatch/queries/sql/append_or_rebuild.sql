SELECT asset, count(*) AS n_if_appended, count(export_id) AS n_if_rebuilt
FROM {{telemetry_history}} LEFT JOIN {{latest_samples}} USING (asset, ts)
GROUP BY asset
