-- uses: sent_frames
SELECT record_id AS message_id, topic, reason,
    if(reason IN ('empty', 'corrupt', 'no_floor'), 'router', 'analytics') AS stage, payload_bytes
FROM sent_frames WHERE source = 'live' AND reason IS NOT NULL
