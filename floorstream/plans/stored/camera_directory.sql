-- uses: valid_frames
WITH heard AS (
    SELECT camera_id, arg_max(floor_id, place) AS floor_id, count(*) AS frames,
        max(frame_time) AS last_seen
    FROM valid_frames GROUP BY ALL
),
sites AS (
    SELECT floor_id, location_id, location.level AS level
    FROM valid_frames QUALIFY place = max(place) OVER (PARTITION BY floor_id)
    UNION ALL
    SELECT floor_id, location_id, level FROM stored_floors ANTI JOIN valid_frames USING (floor_id)
)
SELECT camera_id,
    CASE
        WHEN heard.camera_id IS NULL THEN 'silent'
        WHEN old.camera_id IS NULL THEN 'new'
        WHEN heard.floor_id = old.floor_id THEN 'active'
        ELSE 'moved'
    END AS status,
    coalesce(heard.floor_id, old.floor_id) AS floor_id, location_id, level,
    coalesce(frames, 0) AS frames, last_seen
FROM heard FULL JOIN stored_cameras old USING (camera_id)
LEFT JOIN sites ON sites.floor_id = coalesce(heard.floor_id, old.floor_id)
