-- uses: sent_frames
WITH listed AS (
    SELECT *, unnest(if(object_count > 0, range(object_count), [-1])) AS object_index
    FROM sent_frames WHERE source = 'live' AND is_readable
)
SELECT record_id AS message_id, object_index, received_at::DATE AS received_day, frame_time,
    version, frame_id, location.id AS location_text, location.floor AS floor_text,
    location.level AS level, location.world_coordinates.x AS origin_x,
    location.world_coordinates.y AS origin_y, sensor.id AS sensor_id,
    sensor.description AS description, analytics_module.version AS module_version,
    o.id AS object_id, o.type AS object_type, o.direction AS direction, o.event_type.id AS event_id,
    o.world_coordinates.x AS world_x, o.world_coordinates.y AS world_y, unnest(o.bbox)
FROM (SELECT *, objects[object_index + 1] AS o FROM listed)
