-- uses: distinct_frames
WITH offered AS (
    SELECT *, time_bucket(INTERVAL 5 SECOND, frame_time) + to_seconds(unnest([0, 5, 10])) AS tick
    FROM distinct_frames
),
shown AS (
    FROM offered WHERE frame_time <= tick AND frame_time > tick - INTERVAL 10 SECOND
    QUALIFY place = max(place) OVER (PARTITION BY floor_id, camera_id, tick)
)
SELECT floor_id, tick, count(*) AS cameras, sum(object_count) AS detections,
    min(frame_time) AS oldest_frame_time, max(frame_time) AS newest_frame_time
FROM shown GROUP BY ALL
