-- uses: valid_frames, distinct_frames
-- The detections of valid frames.
SELECT record_id, floor_id, camera_id, frame_time, received_at, place,
    record_id IN (SELECT record_id FROM distinct_frames) AS is_distinct,
    location.world_coordinates AS origin,
    generate_subscripts(objects, 1) - 1 AS object_index, unnest(objects, max_depth := 2)
FROM valid_frames
