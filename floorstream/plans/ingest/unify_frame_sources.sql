-- uses: sent_frames
SELECT camera_id, frame_id, frame_time, source, record_id AS source_id, floor_id, object_count,
    count_if(source = 'live') OVER copies AS live_copies,
    count_if(source = 'file') OVER copies AS file_copies,
    count_if(source = 'compact') OVER copies AS compact_copies
FROM sent_frames
WHERE source != 'floor' AND reason IS NULL AND frame_id IS NOT NULL AND frame_time IS NOT NULL
WINDOW copies AS (PARTITION BY camera_id, frame_id, frame_time)
QUALIFY row_number() OVER (
    copies ORDER BY list_position(['live', 'file', 'compact'], source), record_id, frame_index) = 1
