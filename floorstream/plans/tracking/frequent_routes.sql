-- uses: track_points
WITH entered AS (
    SELECT *, cell_x || ',' || cell_y AS spot FROM track_points
    QUALIFY spot IS DISTINCT FROM lag(spot) OVER (PARTITION BY track ORDER BY step)
),
paths AS (
    SELECT floor_id, track, list(spot ORDER BY step) AS path,
        count(*) OVER (PARTITION BY floor_id) AS total
    FROM entered GROUP BY floor_id, track
),
starts AS (SELECT *, unnest(range(len(path))) AS skipped FROM paths),
routes AS (SELECT *, unnest([3, 4, 5]) AS cells FROM starts)
SELECT floor_id, array_to_string(path[skipped + 1:skipped + cells], '>') AS route, cells,
    count(DISTINCT track) AS tracks, tracks / any_value(total) AS support
FROM routes WHERE skipped + cells <= len(path) GROUP BY 1, 2, 3 HAVING tracks >= 2
