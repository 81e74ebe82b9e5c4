-- uses: document_updates
SELECT kind, document_id,
    count_if(received_at < TIMESTAMPTZ '2024-03-21 00:00:00+00') AS entries_at_failure,
    count(*) AS entries, sum(object_count) AS detections, max(frame_time) AS last_time
FROM document_updates GROUP BY ALL
