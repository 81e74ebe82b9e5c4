-- uses: valid_frames, detections
SELECT record_id, f.camera_id, frame_id, version, f.frame_time,
    coalesce(object_index, -1) AS object_index, id AS object_id, type AS object_type,
    direction, orientation, local_coordinates.x AS local_x, local_coordinates.y AS local_y,
    world_coordinates.x AS world_x, world_coordinates.y AS world_y,
    d.event_type.id AS event_id, d.event_type.type AS event_type,
    bbox.tlx, bbox.tly, bbox.brx, bbox.bry
FROM valid_frames f LEFT JOIN detections d USING (record_id)
