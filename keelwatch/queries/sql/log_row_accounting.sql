SELECT export_id, outcome, count(*) AS n_rows
FROM (
    SELECT export_id, CASE
        WHEN asset IS NULL THEN 'no_serial'
        WHEN asset NOT IN (SELECT asset FROM {{engine_models}}) THEN 'unregistered'
        WHEN parsed.readings IS NULL THEN 'empty'
        WHEN parsed.ts IS NULL THEN 'bad_time'
        WHEN row_number() OVER (
            PARTITION BY asset, parsed.ts
            ORDER BY export_id DESC, parsed.is_child DESC, file_seq DESC, row_seq DESC
        ) > 1 THEN 'replaced'
        ELSE 'kept'
    END AS outcome
    FROM log_rows
    LEFT JOIN {{split_multi_engine_logs}} USING (export_id, file_seq, row_seq)
    LEFT JOIN {{parsed_lines}} parsed USING (export_id, file_seq, row_seq, asset)
)
GROUP BY ALL
