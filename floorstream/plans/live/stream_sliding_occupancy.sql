-- uses: valid_frames
WITH windowed AS (
    SELECT *,
        time_bucket(INTERVAL 5 MINUTE, frame_time) - to_minutes(unnest([0, 5, 10])) AS window_start
    FROM valid_frames WHERE frame_time IS NOT NULL
)
SELECT floor_id, window_start, window_start + INTERVAL 15 MINUTE AS window_end, count(*) AS frames,
    count(DISTINCT camera_id) AS cameras, sum(object_count) AS detections,
    max(object_count) AS peak_count, avg(object_count) AS mean_count
FROM windowed GROUP BY ALL
