-- Every message and uploaded file as text, with a fault unless it is one JSON object.
WITH sent AS (
    SELECT 'live' AS source, * FROM camera_messages
    UNION ALL SELECT 'floor', * FROM floor_messages
    UNION ALL SELECT DISTINCT 'compact', * FROM compact_messages
    UNION ALL SELECT 'file', file_id, NULL, NULL, NULL, encode(file_text) FROM camera_batch_files
)
SELECT
    source, message_id AS record_id, topic, received_at, try(decode(message_key)) AS record_key,
    coalesce(octet_length(payload), 0) AS payload_bytes,
    try(decode(payload)) AS text,
    CASE
        WHEN payload IS NULL OR regexp_full_match(text, '[ \t\r\n]*') THEN 'empty'
        WHEN try(json_type(text)) IS DISTINCT FROM 'OBJECT' THEN 'corrupt'
    END AS fault,
    CASE WHEN fault IS NULL THEN text::JSON END AS document
FROM sent
