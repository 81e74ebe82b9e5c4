-- uses: distinct_frames
WITH cameras AS (
    SELECT topic, camera_id, count(*) AS frames,
        quantile_disc(epoch_us(received_at) - epoch_us(frame_time), 0.5) AS median_delay_us
    FROM distinct_frames GROUP BY ALL
),
servers AS (
    SELECT topic, quantile_disc(median_delay_us, 0.5) AS topic_delay_us FROM cameras GROUP BY ALL
)
SELECT *, topic_delay_us - median_delay_us AS offset_us, abs(offset_us) > 1000000 AS out_of_sync
FROM cameras JOIN servers USING (topic)
