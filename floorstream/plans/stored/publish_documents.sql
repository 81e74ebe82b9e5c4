-- uses: document_updates, merged_histories
WITH old AS (
    SELECT 'floor' AS kind, floor_id AS document_id, [level, location_id] AS kept FROM stored_floors
    UNION ALL SELECT 'camera', camera_id, [description, floor_id] FROM stored_cameras
),
new AS (
    SELECT kind, document_id, frame_time,
        if(kind = 'floor', [location.level, location_id], [sensor.description, floor_id]) AS sent
    FROM document_updates WHERE is_last
),
merged AS (
    SELECT *, if(sent IS NULL OR stored_until > coalesce(frame_time, '-infinity'), kept, sent) AS a
    FROM old FULL JOIN new USING (kind, document_id)
    LEFT JOIN merged_histories USING (kind, document_id)
)
SELECT kind, document_id, a[1] AS label, a[2] AS parent_id,
    if(kept IS NULL, NULL, coalesce(entries - new_entries, 0)) AS entries_first,
    coalesce(entries, 0) AS entries_second, coalesce(entries, 0) AS entries_third,
    coalesce(items, 0) AS items
FROM merged
