-- uses: track_points
WITH steps AS (
    SELECT *, sqrt((x - lag(x) OVER along) ^ 2 + (y - lag(y) OVER along) ^ 2) AS stride
    FROM track_points WINDOW along AS (PARTITION BY track ORDER BY step)
)
SELECT track.record_id AS record_id, track.object_index AS object_index, floor_id, camera_id,
    id AS object_id, min(frame_time) AS started_at, max(frame_time) AS ended_at, count(*) AS points,
    coalesce(sum(stride), 0) AS path_length,
    sqrt((arg_max(x, step) - arg_min(x, step)) ^ 2 + (arg_max(y, step) - arg_min(y, step)) ^ 2)
        AS displacement,
    path_length / nullif((epoch_us(ended_at) - epoch_us(started_at)) / 1e6, 0) AS mean_speed
FROM steps GROUP BY 1, 2, 3, 4, 5
