-- Each mapped cell of each line, with the plain number that it spells and whether it is invalid.
WITH mapped AS (
    SELECT export_id, file_seq, row_seq, asset, is_child, channel, cells[place] AS cell
    FROM log_rows JOIN {{mapped_columns}} USING (export_id, file_seq)
),
invalid AS (SELECT bad_text AS cell FROM invalid_values WHERE list_name = 'reading'),
numbers AS (
    SELECT cell, try_cast(cell AS DOUBLE) AS number
    FROM (SELECT cell FROM mapped UNION SELECT cell FROM invalid)
    WHERE cell SIMILAR TO '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?'
      AND isfinite(number)
)
SELECT mapped.*, number, coalesce(
    cell IN (SELECT cell FROM invalid)
    OR number IN (SELECT number FROM invalid JOIN numbers USING (cell)),
    false
) AS is_invalid
FROM mapped LEFT JOIN numbers USING (cell)
