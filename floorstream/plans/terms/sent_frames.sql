-- uses: json_frames, compact_strings
-- The typed frames of all messages and files, with their keys and the reason if they aren't valid.
WITH decoded AS (
    SELECT 'compact' AS source, record_id, bool_or(is_broken) AS is_broken,
        list(detection ORDER BY object_index) AS detections
    FROM compact_strings GROUP BY ALL
),
typed AS (
    SELECT *, json_transform(frame, '{
        "version": "VARCHAR", "id": "INT", "timestamp": "TIMESTAMPTZ", "@timestamp": "TIMESTAMPTZ",
        "location": {"id": "VARCHAR", "floor": "VARCHAR", "level": "VARCHAR",
                     "world_coordinates": {"x": "DOUBLE", "y": "DOUBLE"}},
        "sensor": {"id": "VARCHAR", "description": "VARCHAR",
                   "local_coordinates": {"x": "DOUBLE", "y": "DOUBLE"}},
        "analyticsModule": {"id": "VARCHAR", "description": "VARCHAR",
                            "source": "VARCHAR", "version": "VARCHAR"},
        "objects": [{"id": "VARCHAR", "direction": "DOUBLE", "orientation": "DOUBLE",
                     "type": "VARCHAR", "local_coordinates": {"x": "DOUBLE", "y": "DOUBLE"},
                     "world_coordinates": {"x": "DOUBLE", "y": "DOUBLE"},
                     "event_type": {"id": "VARCHAR", "type": "VARCHAR"},
                     "bbox": {"tlx": "INT", "tly": "INT", "brx": "INT", "bry": "INT"}}]}') AS f
    FROM json_frames LEFT JOIN decoded USING (source, record_id)
),
keyed AS (
    SELECT *, [f.location.floor, f.location.id, f.sensor.id]
        .list_transform(lambda id: id.replace('urn:', '').replace('uuid:', '').trim('{}'))
        .list_transform(lambda id: id.replace('-', '').regexp_extract('^[0-9a-fA-F]{32}$'))
        .list_transform(lambda id: try_cast(id AS UUID)::VARCHAR) AS ids
    FROM typed
)
SELECT source, record_id, topic, received_at, record_key, payload_bytes, frame_index, frame,
    f.version, f.id AS frame_id, coalesce(f.timestamp, f."@timestamp") AS frame_time,
    f.location, f.sensor, f.analyticsModule AS analytics_module,
    coalesce(detections, f.objects) AS objects, len(objects) AS object_count,
    ids[1] AS floor_id, ids[2] AS location_id, ids[3] AS camera_id,
    fault IS NULL AND is_broken IS NOT TRUE AS is_readable,
    CASE
        WHEN NOT is_readable THEN coalesce(fault, 'corrupt')
        WHEN f.location.floor IS NULL THEN 'no_floor'
        WHEN floor_id IS NULL THEN 'bad_floor_id'
        WHEN location_id IS NULL THEN 'bad_location_id'
        WHEN camera_id IS NULL THEN 'bad_camera_id'
        WHEN f.location.world_coordinates IS NULL OR f.sensor.local_coordinates IS NULL
            OR f.analyticsModule IS NULL OR objects IS NULL THEN 'incomplete_frame'
        WHEN len(list_filter(objects, lambda o: o.world_coordinates IS NULL)) > 0
            THEN 'incomplete_detection'
    END AS reason
FROM keyed
