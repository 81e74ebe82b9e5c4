-- uses: distinct_frames, detections
WITH totals AS (SELECT floor_id, camera_id, count(*) AS total FROM distinct_frames GROUP BY ALL)
SELECT floor_id, camera_id, bbox.tlx AS tlx, bbox.tly AS tly, bbox.brx AS brx, bbox.bry AS bry,
    count(DISTINCT record_id) AS frames, frames / any_value(total) AS frame_share,
    count(DISTINCT date_trunc('hour', frame_time)) AS hours_seen,
    min(frame_time) AS first_seen, max(frame_time) AS last_seen
FROM detections JOIN totals USING (floor_id, camera_id)
WHERE is_distinct AND list_count([bbox.tlx, bbox.tly, bbox.brx, bbox.bry]) = 4
GROUP BY 1, 2, 3, 4, 5, 6 HAVING frame_share >= 0.25 AND hours_seen >= 2
