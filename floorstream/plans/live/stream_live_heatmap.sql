-- uses: sent_frames
WITH seen AS (
    SELECT floor_id, frame_time, unnest([o.world_coordinates FOR o IN objects], recursive := true)
    FROM sent_frames WHERE source = 'floor' AND reason IS NULL AND frame_time IS NOT NULL
),
cells AS (
    SELECT *, floor(x)::BIGINT AS cell_x, floor(y)::BIGINT AS cell_y,
        max(frame_time) OVER (PARTITION BY floor_id, cell_x, cell_y) AS last_seen
    FROM seen WHERE abs(x) <= 1e9 AND abs(y) <= 1e9
)
SELECT floor_id, cell_x, cell_y, count(*) AS points, last_seen,
    sum(0.5 ^ ((epoch_us(last_seen) - epoch_us(frame_time)) / 3.6e9)) AS heat
FROM cells GROUP BY ALL
