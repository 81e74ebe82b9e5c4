-- uses: valid_frames
WITH compared AS (
    SELECT *, frame_time
        <= lag(frame_time) OVER (PARTITION BY floor_id ORDER BY place) + INTERVAL 30 SECOND
        AS continues
    FROM valid_frames WHERE frame_time IS NOT NULL AND object_count > 0
),
cut AS (
    SELECT *, count_if(continues IS NOT TRUE) OVER (ORDER BY floor_id, place) AS period
    FROM compared
)
SELECT floor_id, min(frame_time) AS started_at, max(frame_time) AS ended_at, count(*) AS frames,
    sum(object_count) AS detections, count(DISTINCT camera_id) AS cameras
FROM cut GROUP BY floor_id, period
