-- uses: track_points
WITH together AS (
    SELECT a.track.record_id AS record_id_a, a.track.object_index AS object_index_a,
        b.track.record_id AS record_id_b, b.track.object_index AS object_index_b,
        a.floor_id, a.camera_id, sqrt((a.x - b.x) ^ 2 + (a.y - b.y) ^ 2) AS gap
    FROM track_points a JOIN track_points b ON a.record_id = b.record_id AND a.track < b.track
)
SELECT * EXCLUDE (gap), count(*) AS shared_frames, count_if(gap <= 1.5) AS near_frames,
    avg(gap) AS mean_distance
FROM together GROUP BY ALL HAVING shared_frames >= 5 AND 5 * near_frames >= 4 * shared_frames
