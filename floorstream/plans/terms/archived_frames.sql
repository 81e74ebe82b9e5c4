-- The archive with its keys and the reason why a frame isn't valid.
WITH keyed AS (
    SELECT *, [location.floor, location.id, sensor.id]
        .list_transform(lambda id: id.replace('urn:', '').replace('uuid:', '').trim('{}'))
        .list_transform(lambda id: id.replace('-', '').regexp_extract('^[0-9a-fA-F]{32}$'))
        .list_transform(lambda id: try_cast(id AS UUID)::VARCHAR) AS ids
    FROM camera_frames
)
SELECT * EXCLUDE (ids), len(objects) AS object_count,
    ids[1] AS floor_id, ids[2] AS location_id, ids[3] AS camera_id,
    CASE
        WHEN location.floor IS NULL THEN 'no_floor'
        WHEN floor_id IS NULL THEN 'bad_floor_id'
        WHEN location_id IS NULL THEN 'bad_location_id'
        WHEN camera_id IS NULL THEN 'bad_camera_id'
        WHEN location.world_coordinates IS NULL OR sensor.local_coordinates IS NULL
            OR analytics_module IS NULL OR objects IS NULL THEN 'incomplete_frame'
        WHEN len(list_filter(objects, lambda o: o.world_coordinates IS NULL)) > 0
            THEN 'incomplete_detection'
    END AS reason
FROM keyed
