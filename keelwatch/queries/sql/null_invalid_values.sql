SELECT export_id, file_seq, row_seq, asset, channel, cell, if(is_invalid, NULL, number) AS reading
FROM {{mapped_cells}}
WHERE channel <> 'ts'
