-- uses: points
WITH ordered_pairs AS (
    SELECT a.*, sqrt((a.x - b.x) ^ 2 + (a.y - b.y) ^ 2) AS gap
    FROM points a JOIN points b ON a.record_id = b.record_id AND a.object_index != b.object_index
    WHERE a.is_distinct
)
SELECT floor_id, camera_id, date_trunc('hour', frame_time) AS hour_start,
    count(*) // 2 AS pairs, count_if(gap <= 1.5) // 2 AS close_pairs,
    count(DISTINCT (record_id, object_index)) FILTER (gap <= 1.5) AS close_points,
    count(DISTINCT record_id) FILTER (gap <= 1.5) AS close_frames, min(gap) AS min_distance
FROM ordered_pairs GROUP BY ALL
