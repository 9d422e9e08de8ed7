-- Each distinct cell that is a real time in one of the seven formats.
WITH shaped AS (
    SELECT time_text, string_split_regex(upper(time_text), '[-/: ]') AS f, CASE
        WHEN time_text SIMILAR TO '\d{4}-\d\d?-\d\d? \d\d?:\d\d:\d\d' THEN 1
        WHEN time_text SIMILAR TO '\d\d?/\d\d?/\d\d \d\d?:\d\d:\d\d' THEN 2
        WHEN time_text SIMILAR TO '\d\d?/\d\d?/\d\d \d\d?:\d\d [AaPp][Mm]' THEN 3
        WHEN time_text SIMILAR TO '\d\d?/\d\d?/\d{4} \d\d?:\d\d:\d\d' THEN 4
        WHEN time_text SIMILAR TO '\d\d?/\d\d?/\d{4} \d\d?:\d\d:\d\d [AaPp][Mm]' THEN 5
        WHEN time_text SIMILAR TO '\d\d?/\d\d?/\d\d \d\d?:\d\d' THEN 6
        WHEN time_text SIMILAR TO '\d\d?/\d\d?/\d{4} \d\d?:\d\d' THEN 7
    END AS format_no
    FROM (SELECT DISTINCT unnest(cells) AS time_text FROM log_rows)
),
fields AS (
    SELECT time_text, format_no, f[-1] = 'PM' AS is_pm, format_no IN (3, 5) AS by_halves,
           try_cast(f[if(format_no = 1, 1, 3)] AS INT) + if(format_no IN (2, 3, 6), 2000, 0) AS y,
           try_cast(f[if(format_no = 1, 2, 1)] AS INT) AS m,
           try_cast(f[if(format_no = 1, 3, 2)] AS INT) AS d,
           try_cast(f[4] AS INT) AS h,
           try_cast(f[5] AS INT) AS mi,
           if(format_no IN (3, 6, 7), 0, try_cast(f[6] AS INT)) AS s
    FROM shaped
    WHERE format_no IS NOT NULL
)
SELECT time_text, format_no,
       try_cast(printf('%04d-%02d-%02d', y, m, d) AS DATE)
       + to_seconds(3600 * if(by_halves, h % 12 + 12 * is_pm::INT, h) + 60 * mi + s) AS ts
FROM fields
WHERE ts IS NOT NULL AND y > 0 AND mi < 60 AND s < 60 AND if(by_halves, h BETWEEN 1 AND 12, h < 24)
