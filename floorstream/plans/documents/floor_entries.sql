-- uses: valid_frames, detections
SELECT record_id, f.floor_id, f.frame_time AS entry_time,
    coalesce(object_index, -1) AS object_index, world_coordinates.x, world_coordinates.y
FROM valid_frames f LEFT JOIN detections USING (record_id)
