-- uses: archived_frames
-- The valid archived frames; place is their number in frame order.
SELECT *,
    row_number() OVER (
        ORDER BY frame_time NULLS FIRST, frame_id NULLS FIRST, camera_id, record_id) AS place
FROM archived_frames WHERE reason IS NULL
