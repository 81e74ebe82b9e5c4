-- uses: valid_frames
SELECT a.record_id AS record_id_a, b.record_id AS record_id_b, a.floor_id,
    a.camera_id AS camera_a, b.camera_id AS camera_b,
    a.object_count AS count_a, b.object_count AS count_b,
    epoch_us(b.frame_time) - epoch_us(a.frame_time) AS offset_us
FROM valid_frames a JOIN valid_frames b ON a.floor_id = b.floor_id AND a.camera_id < b.camera_id
WHERE abs(offset_us) <= 50000 AND abs(epoch_us(a.received_at) - epoch_us(b.received_at)) <= 600e6
