-- uses: sent_frames
SELECT record_id AS message_id,
    if(is_routed, 'floor-raw-' || location.floor, 'floor-quarantine') AS destination,
    if(is_routed, NULL, reason) AS reason
FROM (SELECT *, is_readable AND location.floor IS NOT NULL AS is_routed FROM sent_frames)
WHERE source = 'live'
