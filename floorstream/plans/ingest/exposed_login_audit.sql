-- uses: sent_frames
WITH marked AS (
    SELECT *, frame ->> '$.sensor.uri' AS uri,
        json_type(frame, '$.sensor.uri') = 'VARCHAR' AND contains(uri, '://')
            AND contains(split_part(substr(uri, strpos(uri, '://') + 3), '/', 1), '@') AS is_exposed
    FROM sent_frames WHERE source = 'live' AND is_readable AND camera_id IS NOT NULL
)
SELECT topic, camera_id, count(*) AS messages, count_if(is_exposed) AS exposed_messages,
    min(received_at) FILTER (is_exposed) AS first_exposed_at,
    max(received_at) FILTER (is_exposed) AS last_exposed_at
FROM marked GROUP BY ALL HAVING exposed_messages > 0
