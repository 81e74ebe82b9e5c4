-- uses: valid_frames
WITH heard AS (
    SELECT camera_id, received_at AS silent_since,
        lead(received_at) OVER (PARTITION BY camera_id ORDER BY received_at) AS resumed_at,
        (SELECT max(received_at) FROM camera_frames) AS stream_end
    FROM valid_frames
)
SELECT camera_id, silent_since, resumed_at,
    epoch_us(coalesce(resumed_at, stream_end)) - epoch_us(silent_since) AS silence_us,
    if(resumed_at IS NULL, 'open', 'closed') AS status
FROM heard WHERE silence_us > 6 * 3.6e9
