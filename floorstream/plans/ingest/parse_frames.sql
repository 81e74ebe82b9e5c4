-- uses: json_frames
SELECT record_id AS message_id, coalesce(fault, 'readable') AS outcome
FROM json_frames WHERE source = 'live'
