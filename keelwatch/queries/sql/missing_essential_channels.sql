SELECT asset, channel,
       count(*) FILTER (header IS NULL) AS n_logs_missing,
       count(*) AS n_logs,
       max(export_id) FILTER (header IS NULL) AS last_export_id
FROM (
    SELECT DISTINCT export_id, file_seq, asset,
           unnest((SELECT list(DISTINCT channel) FROM header_aliases WHERE essential)) AS channel
    FROM {{registered_columns}}
)
LEFT JOIN {{mapped_columns}} USING (export_id, file_seq, asset, channel)
GROUP BY asset, channel
HAVING n_logs_missing > 0
