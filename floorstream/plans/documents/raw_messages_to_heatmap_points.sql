-- uses: sent_frames
WITH numbered AS (
    SELECT *, row_number() OVER (
        PARTITION BY floor_id
        ORDER BY frame_time NULLS FIRST, frame_id NULLS FIRST, camera_id, record_id
    ) - 1 AS entry_index
    FROM sent_frames WHERE source = 'live' AND reason IS NULL
),
listed AS (
    SELECT *, unnest(if(object_count > 0, range(object_count), [-1])) AS object_index FROM numbered
)
SELECT floor_id, entry_index, record_id AS message_id, camera_id, frame_id, frame_time,
    object_index, unnest(objects[object_index + 1].world_coordinates)
FROM listed
