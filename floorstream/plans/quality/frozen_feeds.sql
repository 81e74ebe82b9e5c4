-- uses: distinct_frames
WITH compared AS (
    SELECT *, object_count = 0
        OR objects IS DISTINCT FROM lag(objects) OVER (PARTITION BY camera_id ORDER BY place)
        AS is_new
    FROM distinct_frames
),
cut AS (SELECT *, count_if(is_new) OVER (ORDER BY camera_id, place) AS picture FROM compared)
SELECT arg_min(record_id, place) AS first_record_id, arg_max(record_id, place) AS last_record_id,
    camera_id, min(frame_time) AS started_at, max(frame_time) AS ended_at, count(*) AS frames,
    object_count, started_at = ended_at AS clock_frozen
FROM cut GROUP BY picture, camera_id, object_count HAVING frames >= 3
