-- uses: sent_frames
SELECT record_id AS message_id, sent.camera_id, sent.floor_id, frame_time,
    CASE
        WHEN f.floor_id IS NULL THEN 'unknown_floor'
        WHEN c.camera_id IS NULL THEN 'unknown_camera'
        WHEN c.floor_id IS DISTINCT FROM sent.floor_id THEN 'other_floor'
        WHEN f.location_id IS DISTINCT FROM sent.location_id THEN 'other_location'
        WHEN f.level IS DISTINCT FROM sent.location.level THEN 'other_level'
    END AS finding,
    c.floor_id AS stored_floor_id
FROM sent_frames sent
LEFT JOIN stored_floors f ON f.floor_id = sent.floor_id
LEFT JOIN stored_cameras c ON c.camera_id = sent.camera_id
WHERE source = 'floor' AND reason IS NULL AND finding IS NOT NULL
