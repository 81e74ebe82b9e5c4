-- uses: valid_frames
SELECT camera_id, number // 500 AS page, number % 500 AS event_index, frame_id, version, frame_time,
    object_count,
    coalesce(array_to_string([coalesce(o.id, '') FOR o IN objects], ','), '') AS object_ids
FROM (
    SELECT *, row_number() OVER (PARTITION BY camera_id ORDER BY place) - 1 AS number
    FROM valid_frames
)
