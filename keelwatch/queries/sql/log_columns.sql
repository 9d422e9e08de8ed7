-- Each log with its columns. A log without columns has one row with a null header.
WITH files AS (
    SELECT DISTINCT export_id, file_seq, headers, asset AS serial
    FROM log_rows JOIN {{serial_from_filename}} USING (export_id, file_seq)
    WHERE asset IS NOT NULL
),
splits AS (
    SELECT * FROM asset_rules
    WHERE kind = 'split' AND match_text IS NOT NULL AND target_name IS NOT NULL
),
logs AS (
    SELECT export_id, file_seq, serial AS asset, false AS is_child FROM files
    UNION
    SELECT export_id, file_seq, target_name, true
    FROM files JOIN splits ON splits.asset = serial AND target_name <> serial
),
owned AS (
    SELECT export_id, file_seq, header, place,
           coalesce(arg_min(target_name, rule_id), any_value(serial)) AS owner
    FROM (SELECT *, unnest(headers) AS header, generate_subscripts(headers, 1) AS place FROM files)
    LEFT JOIN splits ON splits.asset = serial AND contains(header, match_text)
    GROUP BY ALL
)
SELECT logs.*, header, place
FROM logs
LEFT JOIN owned
    ON owned.export_id = logs.export_id AND owned.file_seq = logs.file_seq
    AND (owner = logs.asset OR header = 'Sample Time')
