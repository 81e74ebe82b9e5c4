-- uses: valid_frames
SELECT floor_id, record_id, frame_time, location_id, location.level AS level,
    location.world_coordinates.x AS origin_x, location.world_coordinates.y AS origin_y,
    count(*) OVER (PARTITION BY floor_id) AS frames
FROM valid_frames QUALIFY place = max(place) OVER (PARTITION BY floor_id)
