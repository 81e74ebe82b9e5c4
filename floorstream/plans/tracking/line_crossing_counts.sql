-- uses: track_points
WITH crossings AS (
    SELECT *, (bbox.tlx::BIGINT + bbox.brx) / 2 >= 960 AS is_right
    FROM track_points WHERE bbox.tlx < bbox.brx
    QUALIFY is_right != lag(is_right) OVER (PARTITION BY track ORDER BY step)
),
hours AS (
    SELECT floor_id, camera_id, date_trunc('hour', frame_time) AS hour_start,
        count_if(is_right) AS rightward, count_if(NOT is_right) AS leftward,
        count(DISTINCT track) AS tracks
    FROM crossings GROUP BY ALL
)
SELECT *, sum(rightward - leftward) OVER (
    PARTITION BY floor_id, camera_id, hour_start::DATE ORDER BY hour_start) AS day_balance
FROM hours
