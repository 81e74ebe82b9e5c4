-- uses: document_updates
SELECT kind, document_id, if(kind = 'floor', location_id, floor_id) AS parent_id,
    if(kind = 'floor', location.level, sensor.description) AS label,
    if(kind = 'floor', location.world_coordinates.x, sensor.local_coordinates.x) AS x,
    if(kind = 'floor', location.world_coordinates.y, sensor.local_coordinates.y) AS y,
    count(*) OVER history AS entries, sum(object_count) OVER history AS detections,
    min(frame_time) OVER history AS first_time, max(frame_time) OVER history AS last_time
FROM document_updates WINDOW history AS (PARTITION BY kind, document_id) QUALIFY is_last
