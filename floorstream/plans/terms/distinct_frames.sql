-- uses: valid_frames
-- The first copy of each timed frame.
SELECT * FROM valid_frames WHERE frame_time IS NOT NULL
QUALIFY frame_id IS NULL
    OR record_id = min(record_id) OVER (PARTITION BY camera_id, frame_id, frame_time)
