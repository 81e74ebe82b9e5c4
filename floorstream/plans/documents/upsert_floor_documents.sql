-- uses: document_updates, merged_histories
WITH sides AS (
    SELECT coalesce(old.floor_id, new.floor_id) AS document_id, new.frame_time,
        CASE
            WHEN old.floor_id IS NULL THEN 'inserted'
            WHEN new.floor_id IS NULL THEN 'untouched'
            ELSE 'updated'
        END AS action,
        {site: old.location_id, level: old.level, origin: old.world_coordinates} AS kept,
        {site: new.location_id, level: location.level, origin: location.world_coordinates} AS sent
    FROM stored_floors old
    FULL JOIN (FROM document_updates WHERE kind = 'floor' AND is_last) new
        ON old.floor_id = new.floor_id
),
merged AS (
    SELECT *,
        if(action = 'untouched' OR stored_until > coalesce(frame_time, '-infinity'),
            kept, sent) AS a
    FROM sides LEFT JOIN (FROM merged_histories WHERE kind = 'floor') USING (document_id)
)
SELECT document_id AS floor_id, action, a.site AS location_id, a.level AS level,
    a.origin.x AS origin_x, a.origin.y AS origin_y, coalesce(entries, 0) AS entries,
    coalesce(new_entries, 0) AS new_entries, coalesce(items, 0) AS coordinates, last_time
FROM merged
