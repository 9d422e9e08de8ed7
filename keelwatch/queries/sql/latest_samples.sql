-- The last clean sample to arrive for each asset and second.
SELECT *
FROM {{parsed_lines}}
WHERE ts IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY asset, ts ORDER BY export_id DESC, is_child DESC, file_seq DESC, row_seq DESC
) = 1
