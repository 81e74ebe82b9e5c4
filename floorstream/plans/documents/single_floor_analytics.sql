-- uses: sent_frames
WITH numbered AS (
    SELECT *, row_number() OVER (
        PARTITION BY camera_id ORDER BY frame_time NULLS FIRST, frame_id NULLS FIRST, record_id
    ) - 1 AS event_index
    FROM sent_frames
    WHERE source = 'floor' AND reason IS NULL
        AND topic = (SELECT topic FROM floor_messages GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1)
),
listed AS (
    SELECT *, unnest(if(object_count > 0, range(object_count), [-1])) AS object_index FROM numbered
)
SELECT topic, camera_id, event_index, frame_id, version, frame_time, object_index,
    o.id AS object_id, o.type AS object_type, o.event_type.type AS event_type,
    o.world_coordinates.x AS world_x, o.world_coordinates.y AS world_y
FROM (SELECT *, objects[object_index + 1] AS o FROM listed)
