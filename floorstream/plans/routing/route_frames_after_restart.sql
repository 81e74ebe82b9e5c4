-- uses: sent_frames
SELECT 'floor-raw-' || location.floor AS topic,
    count_if(received_at < TIMESTAMPTZ '2024-03-21 00:00:00+00') AS records_first,
    count(*) AS records_second, count(*) AS records_third,
    coalesce(sum(object_count), 0) AS detections
FROM sent_frames WHERE source = 'live' AND is_readable AND location.floor IS NOT NULL GROUP BY 1
