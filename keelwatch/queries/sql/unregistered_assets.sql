SELECT origin, asset, count(DISTINCT export_id) AS n_exports, count(is_row) AS n_rows
FROM (
    SELECT 'logs' AS origin, asset, export_id, true AS is_row FROM {{split_multi_engine_logs}}
    UNION ALL
    SELECT 'alerts', right(unit_name, 8), export_id, is_row
    FROM {{units_with_alerts}}
    LEFT JOIN (SELECT *, true AS is_row FROM alert_rows) USING (export_id, unit_name)
)
ANTI JOIN asset_registry USING (asset)
GROUP BY ALL
