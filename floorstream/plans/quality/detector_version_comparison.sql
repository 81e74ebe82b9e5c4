-- uses: distinct_frames
WITH versions AS (
    SELECT camera_id, analytics_module.version AS module_version, count(*) AS frames,
        min(received_at) AS first_received_at, avg(object_count) AS mean_count,
        stddev_samp(object_count) AS stddev_count
    FROM distinct_frames WHERE analytics_module.version IS NOT NULL GROUP BY ALL
)
SELECT *, lag(module_version) OVER along AS previous_version,
    mean_count / nullif(lag(mean_count) OVER along, 0) AS count_ratio
FROM versions WINDOW along AS (PARTITION BY camera_id ORDER BY first_received_at, module_version)
