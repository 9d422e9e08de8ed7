SELECT export_id, file_seq, row_seq, asset, is_child,
       coalesce(list(header ORDER BY place) FILTER (place IS NOT NULL), []) AS headers,
       coalesce(list(cells[place] ORDER BY place) FILTER (place IS NOT NULL), []) AS cells
FROM log_rows JOIN {{log_columns}} USING (export_id, file_seq)
GROUP BY export_id, file_seq, row_seq, asset, is_child
