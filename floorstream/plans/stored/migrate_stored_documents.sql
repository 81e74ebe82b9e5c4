-- uses: stored_entries
SELECT kind, document_id, entry_index, entry_time, frame_id, item_count,
    entry_index > min(entry_index) OVER (PARTITION BY kind, document_id, content) AS repeats_earlier
FROM stored_entries
