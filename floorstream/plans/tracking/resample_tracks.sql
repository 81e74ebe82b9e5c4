-- uses: track_points
WITH timed AS (SELECT *, epoch_us(frame_time) AS micros FROM track_points),
ticks AS (
    SELECT track, 1000000 * unnest(
        generate_series(ceil(min(micros) / 1e6)::BIGINT, floor(max(micros) / 1e6)::BIGINT)
    ) AS tick_micros
    FROM timed GROUP BY track
),
reached AS (
    SELECT track, tick_micros, min(step) AS step
    FROM ticks JOIN timed USING (track) WHERE micros >= tick_micros GROUP BY ALL
),
around AS (
    SELECT b.*, tick_micros, coalesce(a.x, b.x) AS from_x, coalesce(a.y, b.y) AS from_y,
        coalesce((b.micros - tick_micros) / (b.micros - a.micros), 0) AS to_go
    FROM reached JOIN timed b USING (track, step)
    LEFT JOIN timed a ON a.track = b.track AND a.step = b.step - 1
)
SELECT track.record_id AS record_id, track.object_index AS object_index, floor_id, camera_id,
    make_timestamptz(tick_micros) AS tick,
    x + (from_x - x) * to_go AS x, y + (from_y - y) * to_go AS y
FROM around
