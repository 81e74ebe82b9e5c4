-- uses: distinct_frames
WITH compared AS (
    SELECT camera_id, frame_time, place,
        {floor_id: floor_id, description: sensor.description, camera_x: sensor.local_coordinates.x,
         camera_y: sensor.local_coordinates.y, module_version: analytics_module.version} AS a,
        a IS DISTINCT FROM lag(a) OVER (PARTITION BY camera_id ORDER BY place) AS is_change
    FROM distinct_frames
),
numbered AS (
    SELECT *, count_if(is_change) OVER (PARTITION BY camera_id ORDER BY place) AS version_number
    FROM compared
),
versions AS (
    SELECT camera_id, version_number, a, min(frame_time) AS valid_from, count(*) AS frames
    FROM numbered GROUP BY ALL
)
SELECT camera_id, version_number, a.*, valid_from, lead(valid_from) OVER along AS valid_to, frames,
    coalesce(a.floor_id != lag(a.floor_id) OVER along, false) AS moved
FROM versions WINDOW along AS (PARTITION BY camera_id ORDER BY version_number)
