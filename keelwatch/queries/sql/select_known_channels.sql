SELECT export_id, file_seq, row_seq, asset, channel, cell
FROM {{mapped_cells}}
WHERE channel <> 'ts'
