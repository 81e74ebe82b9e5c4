-- uses: points
WITH cells AS (
    SELECT floor_id, date_trunc('week', frame_time)::DATE AS week_start,
        floor(x / 2)::BIGINT AS cell_x, floor(y / 2)::BIGINT AS cell_y, count(*) AS seen
    FROM points WHERE is_distinct GROUP BY ALL
),
later AS (SELECT *, seen / sum(seen) OVER (PARTITION BY floor_id, week_start) AS part FROM cells),
earlier AS (SELECT * REPLACE (week_start + 7 AS week_start) FROM later)
SELECT floor_id, week_start, cell_x, cell_y,
    coalesce(later.seen, 0) AS points, coalesce(earlier.seen, 0) AS previous_points,
    coalesce(later.part, 0) AS share, coalesce(earlier.part, 0) AS previous_share,
    CASE sign(share - previous_share) WHEN 1 THEN 'up' WHEN -1 THEN 'down' ELSE 'same' END AS trend
FROM later FULL JOIN earlier USING (floor_id, week_start, cell_x, cell_y)
WHERE (floor_id, week_start) IN (
    SELECT (floor_id, week_start) FROM later INTERSECT SELECT (floor_id, week_start) FROM earlier)
