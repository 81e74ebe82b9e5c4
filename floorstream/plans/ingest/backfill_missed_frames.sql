-- uses: sent_frames
WITH frames AS (
    SELECT camera_id, frame_id, frame_time,
        count_if(source = 'live') AS live, count_if(source = 'file') AS offered
    FROM sent_frames WHERE source IN ('live', 'file') AND reason IS NULL GROUP BY ALL
),
marked AS (
    SELECT *, live = 0 AND frame_id IS NOT NULL AND frame_time IS NOT NULL AS is_inserted
    FROM frames
)
SELECT camera_id, sum(live) AS live_frames, sum(offered) AS offered_frames,
    count_if(is_inserted) AS inserted_frames, live_frames + inserted_frames AS final_frames,
    min(frame_time) FILTER (is_inserted) AS first_inserted,
    max(frame_time) FILTER (is_inserted) AS last_inserted
FROM marked GROUP BY camera_id
