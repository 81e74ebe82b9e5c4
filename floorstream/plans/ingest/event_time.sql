-- uses: sent_frames
SELECT record_id AS message_id, frame ->> 'timestamp' AS timestamp_text,
    frame ->> '@timestamp' AS fallback_text, frame_time
FROM sent_frames WHERE source = 'live' AND is_readable
