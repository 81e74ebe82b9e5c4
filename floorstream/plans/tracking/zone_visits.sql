-- uses: track_points, zone_edges
WITH located AS (
    SELECT track, record_id, object_index, floor_id, camera_id, frame_time,
        local_coordinates.x AS x, local_coordinates.y AS y, row_number() OVER along AS number,
        lead(frame_time, 1, frame_time) OVER along AS next_time
    FROM track_points WHERE abs(local_coordinates.x) <= 1e9 AND abs(local_coordinates.y) <= 1e9
    WINDOW along AS (PARTITION BY track ORDER BY step)
),
held AS (
    SELECT located.*, zone_id, zone_name, zone_kind FROM located JOIN zone_edges USING (floor_id)
    GROUP BY ALL
    HAVING count_if((a.y > y) != (b.y > y)
            AND x < a.x + (y - a.y) / (b.y - a.y) * (b.x - a.x)) % 2 = 1
        OR bool_or((b.x - a.x) * (y - a.y) = (b.y - a.y) * (x - a.x)
            AND x BETWEEN least(a.x, b.x) AND greatest(a.x, b.x)
            AND y BETWEEN least(a.y, b.y) AND greatest(a.y, b.y))
),
runs AS (
    SELECT *, number - row_number() OVER (PARTITION BY track, zone_id ORDER BY number) AS run
    FROM held
)
SELECT zone_id, arg_min(record_id, number) AS record_id,
    arg_min(object_index, number) AS object_index, floor_id, camera_id, zone_name, zone_kind,
    row_number() OVER (PARTITION BY track, zone_id ORDER BY run) AS visit_number,
    count(*) AS points, min(frame_time) AS entered_at, max(next_time) AS left_at,
    (epoch_us(left_at) - epoch_us(entered_at)) / 1e6 AS dwell_seconds
FROM runs GROUP BY track, zone_id, run, floor_id, camera_id, zone_name, zone_kind
