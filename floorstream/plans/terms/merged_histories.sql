-- uses: stored_entries, document_updates
-- The totals of each document's stored and new entries.
SELECT kind, document_id, count(*) AS entries, count_if(is_new) AS new_entries,
    coalesce(sum(item_count), 0) AS items, max(entry_time) AS last_time,
    max(entry_time) FILTER (NOT is_new) AS stored_until
FROM (
    SELECT kind, document_id, entry_time, item_count, false AS is_new FROM stored_entries
    UNION ALL SELECT kind, document_id, frame_time, object_count, true FROM document_updates
)
GROUP BY ALL
