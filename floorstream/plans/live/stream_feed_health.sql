-- uses: sent_frames
SELECT topic, date_trunc('hour', received_at) AS hour_start, count(*) AS messages,
    sum(payload_bytes) AS payload_bytes,
    count(*) FILTER (reason = 'empty') AS empty_messages,
    count(*) FILTER (reason = 'corrupt') AS corrupt_messages,
    count(*) FILTER (is_readable AND reason IS NOT NULL) AS invalid_frames,
    count(*) FILTER (reason IS NULL) AS valid_frames,
    count(*) FILTER (reason IS NULL AND frame_time IS NULL) AS untimed_frames,
    count(*) FILTER (reason IS NULL AND received_at > frame_time + INTERVAL 1 MINUTE)
        AS late_frames,
    count(*) FILTER (reason IS NULL AND received_at < frame_time - INTERVAL 1 MINUTE)
        AS future_frames
FROM sent_frames WHERE source = 'live' GROUP BY ALL
