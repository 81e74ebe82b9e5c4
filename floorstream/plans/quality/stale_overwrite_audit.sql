-- uses: valid_frames
WITH arrivals AS (
    SELECT *, row_number() OVER arrival AS turn,
        epoch_us(max(frame_time) OVER arrival) - epoch_us(frame_time) AS setback
    FROM valid_frames WHERE frame_time IS NOT NULL
    WINDOW arrival AS (PARTITION BY camera_id, frame_time::DATE ORDER BY received_at, record_id)
)
SELECT camera_id, frame_time::DATE AS frame_day, count(*) AS frames,
    count_if(setback > 0) AS overtaken_frames, max(setback) AS max_setback_us,
    arg_max(record_id, turn) AS last_arrived_id, arg_max(record_id, place) AS newest_id,
    arg_max(setback, turn) > 0 AS ends_stale
FROM arrivals GROUP BY ALL
