-- uses: archived_frames
SELECT record_id, floor_id, location_id, camera_id, reason AS reject_reason FROM archived_frames
