-- uses: track_points, coinciding_points
WITH RECURSIVE matches AS (
    SELECT one.track, two.track AS other
    FROM coinciding_points
    JOIN track_points one ON one.record_id = a.record_id AND one.object_index = a.object_index
    JOIN track_points two ON two.record_id = b.record_id AND two.object_index = b.object_index
    GROUP BY ALL HAVING count(*) >= 3
),
reached AS (
    SELECT track, track AS origin FROM track_points WHERE step = 0
    UNION SELECT other, origin FROM reached JOIN matches USING (track)
),
members AS (
    FROM track_points
    JOIN (SELECT track, min(origin) AS head FROM reached GROUP BY ALL) USING (track)
)
SELECT record_id, object_index, floor_id, camera_id, head.record_id AS group_record_id,
    head.object_index AS group_object_index, count_if(step = 0) OVER whole AS group_tracks,
    count(DISTINCT camera_id) OVER whole AS group_cameras,
    min(frame_time) OVER whole AS group_started_at, max(frame_time) OVER whole AS group_ended_at
FROM members WINDOW whole AS (PARTITION BY head) QUALIFY step = 0
