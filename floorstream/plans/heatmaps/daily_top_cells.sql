-- uses: points
WITH hours AS (
    SELECT floor_id, frame_time::DATE AS frame_day, floor(x / 2)::BIGINT AS cell_x,
        floor(y / 2)::BIGINT AS cell_y, hour(frame_time) AS hour, count(*) AS seen
    FROM points WHERE is_distinct GROUP BY ALL
),
days AS (
    SELECT * EXCLUDE (hour, seen), sum(seen) AS points,
        first(hour ORDER BY seen DESC, hour) AS peak_hour
    FROM hours GROUP BY ALL
)
SELECT floor_id, frame_day,
    row_number() OVER (that_day ORDER BY points DESC, cell_x, cell_y) AS cell_rank,
    cell_x, cell_y, points, points / sum(points) OVER that_day AS share, peak_hour
FROM days WINDOW that_day AS (PARTITION BY floor_id, frame_day) QUALIFY cell_rank <= 5
