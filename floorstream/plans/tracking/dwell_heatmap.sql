-- uses: track_points
WITH credited AS (
    SELECT *, coalesce(
        epoch_us(lead(frame_time) OVER (PARTITION BY track ORDER BY step)) - epoch_us(frame_time), 0
    ) AS credit
    FROM track_points
),
stays AS (
    SELECT floor_id, cell_x, cell_y, track, sum(credit) / 1e6 AS stay FROM credited GROUP BY ALL
)
SELECT floor_id, cell_x, cell_y, count(*) AS tracks, sum(stay) AS dwell_seconds,
    max(stay) AS longest_stay_seconds, count_if(stay >= 5) AS lingering_tracks
FROM stays GROUP BY ALL
