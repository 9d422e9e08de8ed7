-- The column that feeds each channel of each log.
WITH present AS {{registered_columns}},
allowed AS (
    SELECT engines.asset, header_aliases.*
    FROM (SELECT DISTINCT asset FROM present) engines
    JOIN header_aliases ON profile IS NULL OR EXISTS (
        SELECT 1 FROM asset_rules r
        WHERE r.kind = 'profile' AND r.asset = engines.asset AND r.target_name = profile
    )
),
renamed AS (
    SELECT present.*, target_name AS channel, rule_id
    FROM present
    JOIN asset_rules r ON r.asset = present.asset AND r.match_text = header
    WHERE kind = 'rename' AND target_name IS NOT NULL
    QUALIFY rule_id = max(rule_id) OVER (PARTITION BY export_id, file_seq, present.asset, header)
),
candidates AS (
    SELECT * EXCLUDE (rule_id), 'rename' AS matched_by, -rule_id AS priority
    FROM renamed SEMI JOIN allowed USING (asset, channel)
    UNION ALL BY NAME
    SELECT present.*, channel, 'alias' AS matched_by, priority
    FROM present
    ANTI JOIN renamed USING (export_id, file_seq, asset, header)
    JOIN allowed USING (asset, header)
)
SELECT * EXCLUDE (priority)
FROM candidates
QUALIFY row_number() OVER (
    PARTITION BY export_id, file_seq, asset, channel ORDER BY matched_by DESC, priority, header
) = 1
