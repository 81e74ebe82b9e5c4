-- uses: distinct_frames, points
WITH RECURSIVE untracked AS (
    SELECT *, [record_id, object_index] AS name FROM points
    WHERE is_distinct AND coalesce(id, '') IN ('', '-1')
),
neighbours AS (
    SELECT lag(record_id) OVER along AS earlier, record_id AS later FROM distinct_frames
    WINDOW along AS (PARTITION BY floor_id, camera_id ORDER BY place)
    QUALIFY frame_time <= lag(frame_time) OVER along + INTERVAL 2 SECOND
),
links AS (
    SELECT a.name, b.name AS successor, sqrt((a.x - b.x) ^ 2 + (a.y - b.y) ^ 2) AS gap
    FROM neighbours
    JOIN untracked a ON a.record_id = earlier JOIN untracked b ON b.record_id = later
    QUALIFY gap <= 1.5
        AND row_number() OVER (PARTITION BY a.name ORDER BY gap, b.object_index) = 1
        AND row_number() OVER (PARTITION BY b.name ORDER BY gap, a.object_index) = 1
),
chains AS (
    SELECT name, name AS head, 0 AS chain_index FROM untracked u
    WHERE NOT EXISTS (FROM links WHERE successor = u.name)
    UNION ALL SELECT successor, head, chain_index + 1 FROM chains JOIN links USING (name)
)
SELECT record_id, object_index, camera_id, head[1] AS chain_record_id,
    head[2] AS chain_object_index, chain_index, count(*) OVER (PARTITION BY head) AS chain_points
FROM untracked JOIN chains USING (name)
