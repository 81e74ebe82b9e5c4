-- uses: distinct_frames
WITH views AS (
    SELECT floor_id, date_trunc('minute', frame_time) AS minute_start, camera_id,
        count(*) AS seen, avg(object_count) AS mean, max(object_count) AS peak
    FROM distinct_frames GROUP BY ALL
),
minutes AS (
    SELECT floor_id, minute_start, count(*) AS cameras, sum(seen) AS frames,
        sum(mean) AS occupancy, max(peak) AS peak_count
    FROM views GROUP BY ALL
)
SELECT *, avg(occupancy) OVER (
    PARTITION BY floor_id ORDER BY minute_start RANGE INTERVAL 59 MINUTE PRECEDING
) AS trailing_occupancy
FROM minutes
