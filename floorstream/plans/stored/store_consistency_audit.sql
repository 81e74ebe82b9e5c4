-- uses: stored_entries
WITH instants AS (
    SELECT floor_id, entry_time,
        count_if(kind = 'floor') AS floor_entries, count_if(kind = 'camera') AS camera_events,
        coalesce(sum(item_count) FILTER (kind = 'floor'), 0) AS floor_items,
        coalesce(sum(item_count) FILTER (kind = 'camera'), 0) AS camera_items
    FROM stored_entries WHERE floor_id IS NOT NULL AND entry_time IS NOT NULL GROUP BY ALL
)
SELECT *,
    CASE
        WHEN floor_id NOT IN (SELECT floor_id FROM stored_floors) THEN 'no_floor_document'
        WHEN floor_entries > camera_events THEN 'more_on_floor'
        WHEN floor_entries < camera_events THEN 'more_on_cameras'
        ELSE 'items_differ'
    END AS problem
FROM instants WHERE floor_entries != camera_events OR floor_items != camera_items
