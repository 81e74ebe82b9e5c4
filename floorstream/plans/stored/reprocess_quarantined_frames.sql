-- uses: sent_frames
WITH by_camera AS (
    SELECT sent.* EXCLUDE (floor_id),
        coalesce(sent.floor_id, try_cast(
            c.floor_id.replace('urn:', '').replace('uuid:', '').trim('{}').replace('-', '')
            .regexp_extract('^[0-9a-fA-F]{32}$') AS UUID)::VARCHAR) AS floor_id,
        coalesce(sent.sensor.local_coordinates, c.local_coordinates) AS spot,
        coalesce(sent.analytics_module, c.analytics_module) AS detector
    FROM sent_frames sent LEFT JOIN stored_cameras c ON c.camera_id = sent.camera_id
    WHERE source = 'live' AND is_readable AND reason IS NOT NULL
),
by_floor AS (
    SELECT sent.* EXCLUDE (location_id),
        coalesce(sent.location_id, try_cast(
            f.location_id.replace('urn:', '').replace('uuid:', '').trim('{}').replace('-', '')
            .regexp_extract('^[0-9a-fA-F]{32}$') AS UUID)::VARCHAR) AS location_id,
        coalesce(sent.location.world_coordinates, f.world_coordinates) AS origin
    FROM by_camera sent LEFT JOIN stored_floors f ON f.floor_id = sent.floor_id
)
SELECT record_id AS message_id,
    if(camera_id || floor_id || location_id IS NOT NULL AND origin IS NOT NULL AND spot IS NOT NULL
        AND detector IS NOT NULL
        AND len(list_filter(objects, lambda o: o.world_coordinates IS NULL)) = 0,
        'recovered', 'rejected') AS status,
    camera_id, floor_id, location_id, frame_time, origin.x AS origin_x, origin.y AS origin_y,
    spot.x AS camera_x, spot.y AS camera_y, detector.version AS module_version, object_count
FROM by_floor
