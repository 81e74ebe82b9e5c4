-- uses: valid_frames
WITH checked AS (
    SELECT *, epoch_us(received_at) - epoch_us(frame_time) AS delay,
        CASE
            WHEN frame_time IS NULL THEN 'missing'
            WHEN frame_time > received_at + INTERVAL 1 MINUTE THEN 'future'
            WHEN frame_time < received_at - INTERVAL 30 DAY THEN 'ancient'
        END AS fault
    FROM valid_frames
),
servers AS (
    SELECT topic, quantile_disc(floor(delay / 1000)::BIGINT, 0.5) AS usual_millis
    FROM checked WHERE fault IS NULL GROUP BY ALL
)
SELECT record_id, camera_id, frame_time, fault,
    received_at - to_milliseconds(coalesce(usual_millis, 0)) AS repaired_time
FROM checked LEFT JOIN servers USING (topic) WHERE fault IS NOT NULL
