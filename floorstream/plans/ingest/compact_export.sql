WITH listed AS (
    SELECT record_id, generate_subscripts(objects, 1) - 1 AS object_index, unnest(objects) AS o
    FROM camera_frames
),
spelled AS (
    SELECT *, list_transform(
        [o.direction, o.orientation, o.local_coordinates.x, o.local_coordinates.y,
         o.world_coordinates.x, o.world_coordinates.y],
        lambda v: CASE WHEN v BETWEEN -1e9 AND 1e9 THEN v::VARCHAR::DECIMAL(18, 6) END) AS n
    FROM listed
)
SELECT record_id, object_index,
    CASE WHEN o IS NOT NULL THEN concat(
        o.event_type.type, '|', o.id, '||', o.bbox.tlx, '|', o.bbox.tly, '|', o.bbox.brx, '|',
        o.bbox.bry, '|', n[1], '|', n[2], '|', o.type, '|#|', n[3], ',', n[4], '|', n[5], ',', n[6]
    ) END AS encoded,
    contains(concat(o.event_type.type, o.id, o.type), '|') AS ambiguous
FROM spelled
