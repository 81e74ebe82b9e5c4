-- uses: valid_frames
SELECT camera_id, record_id, frame_time, floor_id, sensor.description AS description,
    sensor.local_coordinates.x AS camera_x, sensor.local_coordinates.y AS camera_y,
    analytics_module.id AS module_id, analytics_module.description AS module_description,
    analytics_module.source AS module_source, analytics_module.version AS module_version,
    count(DISTINCT floor_id) OVER (PARTITION BY camera_id) AS floors
FROM valid_frames QUALIFY place = max(place) OVER (PARTITION BY camera_id)
