-- uses: distinct_frames
WITH scoped AS (
    SELECT frame_time, object_count, camera_id AS camera,
        unnest(['camera', 'floor', 'location', 'estate']) AS scope,
        unnest([location_id, location_id, location_id, 'ALL']) AS location_id,
        unnest([floor_id, floor_id, 'ALL', 'ALL']) AS floor_id,
        unnest([camera_id, 'ALL', 'ALL', 'ALL']) AS camera_id
    FROM distinct_frames
)
SELECT frame_time::DATE AS frame_day, scope, location_id, floor_id, camera_id, count(*) AS frames,
    count_if(object_count = 0) AS empty_frames, sum(object_count) AS detections,
    count(DISTINCT camera) AS cameras,
    count(DISTINCT date_trunc('minute', frame_time)) AS active_minutes
FROM scoped GROUP BY ALL
