-- uses: valid_frames
WITH counted AS (
    SELECT camera_id, frame_id::BIGINT AS counter, frame_time, count(*) - 1 AS resent
    FROM valid_frames WHERE frame_id IS NOT NULL AND frame_time IS NOT NULL GROUP BY ALL
),
compared AS (
    SELECT *, counter - lag(counter) OVER along AS step,
        step > 1 AND frame_time <= lag(frame_time) OVER along + INTERVAL 5 SECOND AS is_gap
    FROM counted WINDOW along AS (PARTITION BY camera_id ORDER BY frame_time, counter)
)
SELECT camera_id, frame_time::DATE AS frame_day, count(*) AS frames, sum(resent) AS resent_frames,
    count(*) FILTER (step < 0) AS restarts, count(*) FILTER (is_gap) AS gaps,
    coalesce(sum(step - 1) FILTER (is_gap), 0) AS lost_frames,
    lost_frames / (frames + lost_frames) AS loss_rate
FROM compared GROUP BY 1, 2
