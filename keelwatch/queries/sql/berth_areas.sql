WITH RECURSIVE stops AS (
    SELECT asset, floor(latitude * 128)::INT AS cell_y, floor(longitude * 128)::INT AS cell_x
    FROM engine_history
    WHERE ts IS NOT NULL AND vessel_speed < 1
      AND latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180
),
busy AS (SELECT cell_y, cell_x, count(*) AS n_stops FROM stops GROUP BY ALL HAVING count(*) >= 3),
reached AS (
    SELECT cell_y, cell_x, cell_y AS area_y, cell_x AS area_x FROM busy
    UNION
    SELECT busy.cell_y, busy.cell_x, area_y, area_x
    FROM reached
    JOIN busy ON busy.cell_y BETWEEN reached.cell_y - 1 AND reached.cell_y + 1
             AND busy.cell_x BETWEEN reached.cell_x - 1 AND reached.cell_x + 1
),
members AS (SELECT DISTINCT ON (cell_y, cell_x) * FROM reached ORDER BY area_y, area_x),
areas AS (
    SELECT area_y, area_x,
           count(DISTINCT (cell_y, cell_x)) AS area_cells, count(DISTINCT asset) AS area_assets
    FROM members JOIN stops USING (cell_y, cell_x)
    GROUP BY ALL
)
SELECT * FROM busy JOIN members USING (cell_y, cell_x) JOIN areas USING (area_y, area_x)
