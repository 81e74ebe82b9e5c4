-- uses: sent_frames, compact_strings
SELECT record_id AS message_id, object_index, camera_id, frame_time, layout,
    detection.id AS object_id, detection.type AS object_type,
    detection.event_type.type AS event_type, unnest(detection.bbox),
    detection.direction AS direction, detection.orientation AS orientation,
    detection.local_coordinates.x AS local_x, detection.local_coordinates.y AS local_y,
    detection.world_coordinates.x AS world_x, detection.world_coordinates.y AS world_y
FROM sent_frames JOIN compact_strings USING (record_id)
WHERE source = 'compact' AND reason IS NULL
