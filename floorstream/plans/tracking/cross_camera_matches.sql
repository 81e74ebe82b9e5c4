-- uses: coinciding_points
SELECT a.record_id AS record_id, a.object_index AS object_index, floor_id,
    count(*) OVER own AS candidates,
    b.record_id AS match_record_id, b.object_index AS match_object_index,
    b.camera_id AS match_camera_id, distance
FROM coinciding_points WINDOW own AS (PARTITION BY a.record_id, a.object_index)
QUALIFY row_number() OVER (own ORDER BY distance, b.record_id, b.object_index) = 1
