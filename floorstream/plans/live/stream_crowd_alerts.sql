-- uses: valid_frames
WITH timed AS (
    SELECT *, date_trunc('hour', received_at) AS hour_start,
        epoch_us(received_at) - epoch_us(frame_time) AS delay,
        min(delay) OVER (
            PARTITION BY camera_id, hour_start ORDER BY received_at, record_id) AS so_far
    FROM valid_frames WHERE frame_time IS NOT NULL
),
hours AS (
    SELECT camera_id, hour_start, quantile_disc(min(delay), 0.5) OVER (
        PARTITION BY camera_id ORDER BY epoch(hour_start) / 3600
        RANGE BETWEEN 168 PRECEDING AND 1 PRECEDING) AS usual
    FROM timed GROUP BY camera_id, hour_start
)
SELECT floor_id, camera_id, date_trunc('minute', received_at) AS minute_start,
    count(*) AS crowded_frames, max(object_count) AS peak_count
FROM timed JOIN hours USING (camera_id, hour_start)
WHERE object_count >= 5 AND (delay <= coalesce(usual, so_far) + 60000000 OR abs(delay) <= 60000000)
GROUP BY ALL HAVING crowded_frames >= 3
