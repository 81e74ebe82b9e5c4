-- The history elements of all stored documents; content is the whole element as text.
WITH floors AS (
    SELECT floor_id, generate_subscripts(heatmap_datapoints, 1) - 1 AS entry_index,
        unnest(heatmap_datapoints) AS entry
    FROM stored_floors
),
cameras AS (
    SELECT camera_id, floor_id, generate_subscripts(events, 1) - 1 AS entry_index,
        unnest(events) AS entry
    FROM stored_cameras
)
SELECT 'floor' AS kind, floor_id AS document_id, floor_id, entry_index,
    entry.timestamp AS entry_time, NULL::INT AS frame_id, len(entry.coordinates) AS item_count,
    to_json(entry) AS content
FROM floors
UNION ALL
SELECT 'camera', camera_id, floor_id, entry_index,
    entry.timestamp, entry.frame_id, len(entry.objects), to_json(entry)
FROM cameras
