WITH time_cells AS (
    SELECT export_id, file_seq, row_seq, cells[list_position(headers, header)] AS time_text
    FROM log_rows
    LEFT JOIN (SELECT * FROM header_aliases WHERE channel = 'ts') ON list_contains(headers, header)
    QUALIFY row_number() OVER (PARTITION BY export_id, file_seq, row_seq ORDER BY priority) = 1
)
SELECT time_cells.*, format_no, ts FROM time_cells LEFT JOIN {{time_texts}} USING (time_text)
