-- uses: points
WITH seen AS (
    SELECT floor_id, camera_id, (floor(x)::BIGINT, floor(y)::BIGINT) AS cell, count(*) AS in_cell
    FROM points GROUP BY ALL
),
marked AS (
    SELECT *, count(*) OVER (PARTITION BY floor_id, cell) = 1 AS is_sole,
        count(DISTINCT cell) OVER (PARTITION BY floor_id) AS floor_cells
    FROM seen
)
SELECT floor_id, camera_id, count(*) AS cells, sum(in_cell) AS points,
    count_if(is_sole) AS sole_cells, sum(if(is_sole, in_cell, 0)) AS sole_points,
    sole_cells / any_value(floor_cells) AS lost_share
FROM marked GROUP BY floor_id, camera_id
