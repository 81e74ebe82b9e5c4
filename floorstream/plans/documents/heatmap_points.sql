SELECT record_id, object_index, o.world_coordinates.x AS x, o.world_coordinates.y AS y
FROM (
    SELECT record_id, generate_subscripts(objects, 1) - 1 AS object_index, unnest(objects) AS o
    FROM camera_frames
)
