-- DuckDB's edit distance counts bytes, so each non-ASCII letter is first made a single one.
SELECT dropped.*, nearest.*
FROM (
    SELECT header, count(*) AS n_logs, count(DISTINCT asset) AS n_assets
    FROM {{registered_columns}}
    ANTI JOIN {{mapped_columns}} USING (export_id, file_seq, asset, header)
    WHERE header IS NOT NULL
    GROUP BY header
) dropped,
LATERAL (
    SELECT a.header AS nearest_header,
           levenshtein(regexp_replace(dropped.header, '[^ -~]', chr(1), 'g'), a.header)::INT
               AS edit_distance
    FROM header_aliases a
    ORDER BY edit_distance, a.header
    LIMIT 1
) nearest
