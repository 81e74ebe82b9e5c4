-- uses: stored_entries, zone_edges
WITH items AS (
    SELECT 'floor' AS kind, floor_id AS document_id, floor_id, entry_number, item_number,
        item.x - world_coordinates.x AS x, item.y - world_coordinates.y AS y
    FROM stored_floors, unnest(heatmap_datapoints) WITH ORDINALITY e(entry, entry_number),
        unnest(entry.coordinates) WITH ORDINALITY i(item, item_number)
    UNION ALL
    SELECT 'camera', camera_id, floor_id, entry_number, item_number,
        item.local_coordinates.x, item.local_coordinates.y
    FROM stored_cameras, unnest(events) WITH ORDINALITY e(entry, entry_number),
        unnest(entry.objects) WITH ORDINALITY i(item, item_number)
),
erased AS (
    SELECT DISTINCT kind, document_id, entry_number, item_number
    FROM items JOIN zone_edges USING (floor_id)
    WHERE zone_kind = 'private' AND abs(x) <= 1e9 AND abs(y) <= 1e9
    GROUP BY kind, document_id, entry_number, item_number, zone_id
    HAVING count_if((a.y > y) != (b.y > y)
            AND x < a.x + (y - a.y) / (b.y - a.y) * (b.x - a.x)) % 2 = 1
        OR bool_or((b.x - a.x) * (y - a.y) = (b.y - a.y) * (x - a.x)
            AND x BETWEEN least(a.x, b.x) AND greatest(a.x, b.x)
            AND y BETWEEN least(a.y, b.y) AND greatest(a.y, b.y))
),
losses AS (
    SELECT kind, document_id, entry_number - 1 AS entry_index, count(*) AS lost
    FROM erased GROUP BY ALL
),
documents AS (
    SELECT 'floor' AS kind, floor_id AS document_id FROM stored_floors
    UNION ALL SELECT 'camera', camera_id FROM stored_cameras
)
SELECT kind, document_id, count(entry_index) AS entries, count(lost) AS changed_entries,
    coalesce(sum(item_count), 0) - coalesce(sum(lost), 0) AS kept_items,
    coalesce(sum(lost), 0) AS erased_items
FROM documents LEFT JOIN stored_entries USING (kind, document_id)
LEFT JOIN losses USING (kind, document_id, entry_index)
GROUP BY ALL
