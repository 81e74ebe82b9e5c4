-- uses: document_updates, merged_histories
WITH sides AS (
    SELECT coalesce(old.camera_id, new.camera_id) AS document_id, new.frame_time,
        CASE
            WHEN old.camera_id IS NULL THEN 'inserted'
            WHEN new.camera_id IS NULL THEN 'untouched'
            ELSE 'updated'
        END AS action,
        {label: old.description, spot: old.local_coordinates,
         module: old.analytics_module, floor_id: old.floor_id} AS kept,
        {label: sensor.description, spot: sensor.local_coordinates,
         module: new.analytics_module, floor_id: new.floor_id} AS sent
    FROM stored_cameras old
    FULL JOIN (FROM document_updates WHERE kind = 'camera' AND is_last) new
        ON old.camera_id = new.camera_id
),
merged AS (
    SELECT *,
        if(action = 'untouched' OR stored_until > coalesce(frame_time, '-infinity'),
            kept, sent) AS a
    FROM sides LEFT JOIN (FROM merged_histories WHERE kind = 'camera') USING (document_id)
)
SELECT document_id AS camera_id, action, a.label AS description, a.spot.x AS camera_x,
    a.spot.y AS camera_y, a.module.id AS module_id, a.module.version AS module_version,
    a.floor_id AS floor_id, coalesce(entries, 0) AS entries,
    coalesce(new_entries, 0) AS new_entries, coalesce(items, 0) AS detections, last_time
FROM merged
