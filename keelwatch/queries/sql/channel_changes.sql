WITH last_logs AS (
    SELECT asset, export_id, file_seq
    FROM {{registered_columns}}
    QUALIFY row_number() OVER (
        PARTITION BY asset, export_id ORDER BY is_child DESC, file_seq DESC
    ) = 1
),
steps AS (
    SELECT asset, export_id,
           lag(export_id) OVER (PARTITION BY asset ORDER BY export_id) AS prev_export_id
    FROM last_logs
    QUALIFY prev_export_id IS NOT NULL
),
layouts AS (SELECT * FROM {{mapped_columns}} JOIN last_logs USING (asset, export_id, file_seq))
SELECT steps.asset, steps.export_id, channel, prev_export_id,
       CASE WHEN count(*) = 2 THEN 'renamed'
            WHEN max(layouts.export_id) = prev_export_id THEN 'removed' ELSE 'added' END AS change,
       max(header) FILTER (layouts.export_id = prev_export_id) AS old_header,
       max(header) FILTER (layouts.export_id = steps.export_id) AS new_header
FROM steps
JOIN layouts
    ON layouts.asset = steps.asset AND layouts.export_id IN (steps.export_id, prev_export_id)
GROUP BY steps.asset, steps.export_id, channel, prev_export_id
HAVING old_header IS DISTINCT FROM new_header
