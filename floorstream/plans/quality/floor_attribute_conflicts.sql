-- uses: valid_frames
WITH cameras AS (FROM valid_frames QUALIFY place = max(place) OVER (PARTITION BY camera_id)),
floors AS (FROM valid_frames QUALIFY place = max(place) OVER (PARTITION BY floor_id))
SELECT floor_id, c.camera_id, c.frame_time AS last_seen,
    c.location_id != f.location_id AS other_location,
    c.location.level IS DISTINCT FROM f.location.level AS other_level,
    c.location.world_coordinates IS DISTINCT FROM f.location.world_coordinates AS other_origin
FROM cameras c JOIN floors f USING (floor_id)
WHERE other_location OR other_level OR other_origin
