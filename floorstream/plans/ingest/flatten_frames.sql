-- uses: sent_frames
SELECT record_id AS message_id, version, frame_id, frame_time, location.floor AS floor_text,
    sensor.id AS sensor_id, analytics_module.version AS module_version, object_count
FROM sent_frames WHERE source = 'live' AND is_readable
