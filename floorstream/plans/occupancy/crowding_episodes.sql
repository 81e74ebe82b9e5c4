-- uses: distinct_frames
WITH compared AS (
    SELECT *, object_count >= 5 AND lag(object_count) OVER along >= 5
        AND frame_time <= lag(frame_time) OVER along + INTERVAL 5 SECOND AS continues
    FROM distinct_frames WINDOW along AS (PARTITION BY floor_id, camera_id ORDER BY place)
),
cut AS (
    SELECT *, count_if(continues IS NOT TRUE) OVER (ORDER BY floor_id, camera_id, place) AS episode
    FROM compared
)
SELECT arg_min(record_id, place) AS first_record_id, floor_id, camera_id,
    min(frame_time) AS started_at, max(frame_time) AS ended_at, count(*) AS frames,
    max(object_count) AS peak_count, avg(object_count) AS mean_count
FROM cut GROUP BY episode, floor_id, camera_id HAVING frames >= 3
