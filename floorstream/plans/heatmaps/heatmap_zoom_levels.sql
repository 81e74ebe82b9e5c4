-- uses: points
SELECT floor_id, zoom, floor(x / size)::BIGINT AS cell_x, floor(y / size)::BIGINT AS cell_y,
    floor(cell_x / 16)::BIGINT AS tile_x, floor(cell_y / 16)::BIGINT AS tile_y,
    count(*) AS points, count(DISTINCT camera_id) AS cameras
FROM (SELECT *, unnest(range(6)) AS zoom, unnest([8, 4, 2, 1, 0.5, 0.25]) AS size FROM points)
GROUP BY ALL
