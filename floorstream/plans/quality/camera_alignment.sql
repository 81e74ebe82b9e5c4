-- uses: points
WITH timed AS (
    SELECT floor_id, camera_id, x, y, epoch_us(frame_time) AS micros, floor(micros / 1e6) AS second
    FROM points WHERE is_distinct
),
widened AS (SELECT * REPLACE (unnest([second - 1, second, second + 1]) AS second) FROM timed),
displacements AS (
    SELECT floor_id, a.camera_id AS camera_a, b.camera_id AS camera_b,
        b.x - a.x AS dx, b.y - a.y AS dy, [floor(a.x / 0.5), floor(a.y / 0.5)]::BIGINT[] AS place
    FROM timed a JOIN widened b USING (floor_id, second)
    WHERE camera_a < camera_b AND abs(a.micros - b.micros) <= 100000
        AND abs(dx) <= 10 AND abs(dy) <= 10
),
bins AS (
    SELECT floor_id, camera_a, camera_b,
        floor(dx / 0.3)::BIGINT + i AS bin_x, floor(dy / 0.3)::BIGINT + j AS bin_y,
        count(DISTINCT place) AS places, count(*) AS pairs, avg(dx) AS shift_x, avg(dy) AS shift_y
    FROM displacements, range(2) across(i), range(2) along(j) GROUP BY ALL
),
consistent AS (
    SELECT * EXCLUDE (bin_x, bin_y) FROM bins
    WINDOW fullest AS (
        PARTITION BY floor_id, camera_a, camera_b ORDER BY places DESC, pairs DESC, bin_x, bin_y)
    QUALIFY row_number() OVER fullest = 1
        AND places >= greatest(5, 2 * lead(places, 9, 0) OVER fullest)
),
ground AS (SELECT DISTINCT floor_id, camera_id, [floor(x), floor(y)]::BIGINT[] AS cell FROM points),
neighbours AS (
    SELECT DISTINCT floor_id, a.camera_id AS camera_a, b.camera_id AS camera_b
    FROM ground a JOIN ground b USING (floor_id, cell) WHERE camera_a < camera_b
)
SELECT *, CASE
        WHEN places IS NULL THEN 'unmatched'
        WHEN sqrt(shift_x ^ 2 + shift_y ^ 2) <= 0.3 THEN 'aligned'
        ELSE 'shifted'
    END AS status
FROM consistent FULL JOIN neighbours USING (floor_id, camera_a, camera_b)
