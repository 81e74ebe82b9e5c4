-- uses: stored_entries
WITH documents AS (
    SELECT 'floor' AS kind, floor_id AS document_id FROM stored_floors
    UNION ALL SELECT 'camera', camera_id FROM stored_cameras
),
marked AS (
    SELECT *, (entry_time < TIMESTAMPTZ '2024-03-01 00:00:00+00') IS TRUE AS is_expired
    FROM stored_entries
)
SELECT kind, document_id,
    count(*) FILTER (NOT is_expired) AS kept_entries,
    count(*) FILTER (is_expired) AS expired_entries,
    coalesce(sum(item_count) FILTER (is_expired), 0) AS expired_items,
    first(entry_time ORDER BY entry_index) FILTER (NOT is_expired) AS first_kept_time
FROM documents LEFT JOIN marked USING (kind, document_id) GROUP BY ALL
