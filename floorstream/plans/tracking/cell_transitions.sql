-- uses: track_points
WITH counted AS (
    SELECT a.floor_id, a.cell_x AS from_x, a.cell_y AS from_y, b.cell_x AS to_x, b.cell_y AS to_y,
        count(*) AS moves, count(DISTINCT a.track) AS tracks
    FROM track_points a JOIN track_points b ON a.track = b.track AND a.step + 1 = b.step
    WHERE a.cell_x != b.cell_x OR a.cell_y != b.cell_y GROUP BY ALL
)
SELECT m.*,
    m.moves / sum(m.moves) OVER (PARTITION BY m.floor_id, m.from_x, m.from_y) AS probability,
    coalesce(back.moves, 0) AS reverse_moves
FROM counted m LEFT JOIN counted back ON back.floor_id = m.floor_id
    AND (back.from_x, back.from_y, back.to_x, back.to_y) = (m.to_x, m.to_y, m.from_x, m.from_y)
