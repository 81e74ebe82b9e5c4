-- uses: points
WITH cells AS (
    SELECT floor_id, floor(x)::BIGINT AS cx, floor(y)::BIGINT AS cy, count(*) AS seen
    FROM points GROUP BY ALL
),
across AS (SELECT *, unnest(range(-2, 3)) AS dx, unnest([1, 4, 6, 4, 1]) AS wx FROM cells),
spread AS (SELECT *, unnest(range(-2, 3)) AS dy, unnest([1, 4, 6, 4, 1]) AS wy FROM across)
SELECT floor_id, cx + dx AS cell_x, cy + dy AS cell_y,
    coalesce(sum(seen) FILTER (dx = 0 AND dy = 0), 0) AS points,
    sum(seen * wx * wy / 256) AS density
FROM spread GROUP BY ALL
