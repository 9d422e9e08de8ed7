SELECT export_id, file_seq, asset, channel,
       count(*) FILTER (coalesce(cell, '') = '') AS n_empty,
       count(*) FILTER (cell <> '' AND is_invalid) AS n_invalid,
       count(number) FILTER (NOT is_invalid) AS n_readings,
       count(*) FILTER (cell <> '' AND NOT is_invalid AND number IS NULL) AS n_junk,
       count(*) FILTER (cell <> '' AND number IS NULL) = 0 AS all_numeric
FROM {{mapped_cells}}
WHERE channel <> 'ts'
GROUP BY ALL
