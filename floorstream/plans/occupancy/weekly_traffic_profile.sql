-- uses: distinct_frames
WITH slots AS (
    SELECT floor_id, slot // 24 + 1 AS weekday, slot % 24 AS hour_of_day
    FROM (SELECT floor_id, unnest(range(168)) AS slot
        FROM (SELECT DISTINCT floor_id FROM distinct_frames))
),
seen AS (
    SELECT floor_id, isodow(frame_time) AS weekday, hour(frame_time) AS hour_of_day, count(*) AS n,
        count(DISTINCT frame_time::DATE) AS dates,
        list(object_count ORDER BY object_count) AS counts
    FROM distinct_frames GROUP BY ALL
)
SELECT floor_id, weekday, hour_of_day,
    coalesce(n, 0) AS frames, coalesce(dates, 0) AS observed_days,
    list_avg(counts) AS mean_count, counts[(n + 1) // 2] AS median_count,
    counts[(95 * n + 99) // 100] AS p95_count
FROM slots LEFT JOIN seen USING (floor_id, weekday, hour_of_day)
