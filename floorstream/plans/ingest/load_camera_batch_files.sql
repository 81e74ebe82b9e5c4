-- uses: sent_frames
SELECT record_id AS file_id, frame_index, frame_id, frame_time, location.floor AS floor_text,
    sensor.id AS sensor_id, sensor.description AS description, object_count,
    reason IS NULL AS is_valid
FROM sent_frames WHERE source = 'file' AND is_readable
