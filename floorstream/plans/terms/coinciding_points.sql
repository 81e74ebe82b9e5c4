-- uses: points
-- The points of distinct frames that two cameras report at the same place and moment, both ways.
WITH timed AS (
    SELECT record_id, object_index, floor_id, camera_id, x, y,
        epoch_us(frame_time) AS micros, floor(micros / 1e6) AS second
    FROM points WHERE is_distinct
),
widened AS (SELECT * REPLACE (unnest([second - 1, second, second + 1]) AS second) FROM timed)
SELECT floor_id, a, b, sqrt((a.x - b.x) ^ 2 + (a.y - b.y) ^ 2) AS distance
FROM timed a JOIN widened b USING (floor_id, second)
WHERE a.camera_id != b.camera_id AND abs(a.micros - b.micros) <= 100000 AND distance <= 0.3
