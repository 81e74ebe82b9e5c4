-- uses: sent_frames
SELECT record_id AS message_id, topic, record_key, frame_id, frame_time, object_count
FROM sent_frames WHERE source = 'floor' AND is_readable AND starts_with(topic, 'floor-raw-')
