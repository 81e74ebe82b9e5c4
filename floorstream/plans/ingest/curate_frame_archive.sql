-- uses: valid_frames, distinct_frames
SELECT frame_time::DATE AS frame_day, count(*) AS frames,
    count_if(frame_time IS NULL OR record_id IN (SELECT record_id FROM distinct_frames))
        AS first_copies,
    sum(object_count) AS detections
FROM valid_frames GROUP BY ALL
