-- uses: points
WITH stored AS (
    SELECT floor_id, unnest(entry.coordinates, recursive := true)
    FROM (SELECT floor_id, unnest(heatmap_datapoints) AS entry FROM stored_floors)
),
cells AS (
    SELECT floor_id, floor(x)::BIGINT AS cell_x, floor(y)::BIGINT AS cell_y,
        count(*) AS points, count_if(is_stored) AS stored_points
    FROM (
        SELECT floor_id, x, y, false AS is_stored FROM points
        UNION ALL SELECT floor_id, x, y, true FROM stored WHERE abs(x) <= 1e9 AND abs(y) <= 1e9
    )
    GROUP BY ALL
)
SELECT *, points / sum(points) OVER (PARTITION BY floor_id) AS share,
    points / max(points) OVER (PARTITION BY floor_id) AS intensity
FROM cells
