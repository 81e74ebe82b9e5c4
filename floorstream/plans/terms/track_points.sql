-- uses: points
-- The points of all tracks; track names the first point, and step counts from 0.
WITH tracked AS (
    SELECT * FROM points WHERE is_distinct AND id NOT IN ('', '-1')
    QUALIFY object_index = min(object_index) OVER (PARTITION BY record_id, id)
),
paused AS (
    SELECT *, epoch_us(frame_time) - epoch_us(lag(frame_time) OVER (
        PARTITION BY camera_id, floor_id, id ORDER BY place)) AS pause
    FROM tracked
),
cut AS (
    SELECT *, count(*) FILTER (pause > 10000000) OVER (
        PARTITION BY camera_id, floor_id, id ORDER BY place) AS cuts
    FROM paused
)
SELECT *, first({record_id: record_id, object_index: object_index}) OVER along AS track,
    row_number() OVER along - 1 AS step,
    floor(x / 2)::BIGINT AS cell_x, floor(y / 2)::BIGINT AS cell_y
FROM cut WINDOW along AS (PARTITION BY camera_id, floor_id, id, cuts ORDER BY place)
