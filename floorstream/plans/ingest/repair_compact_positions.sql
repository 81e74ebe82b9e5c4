-- uses: sent_frames, compact_strings
WITH short AS (
    SELECT *, location.world_coordinates AS origin, detection.local_coordinates AS own
    FROM sent_frames JOIN compact_strings USING (record_id)
    WHERE source = 'compact' AND reason IS NULL AND layout = 10
)
SELECT record_id AS message_id, object_index, floor_id,
    origin.x + own.x AS world_x, origin.y + own.y AS world_y,
    world_x - detection.world_coordinates.x AS shift_x,
    world_y - detection.world_coordinates.y AS shift_y
FROM short
WHERE abs(origin.x) <= 1e9 AND abs(origin.y) <= 1e9 AND abs(own.x) <= 1e9 AND abs(own.y) <= 1e9
