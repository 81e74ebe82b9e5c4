-- uses: points
WITH footprints AS (
    SELECT *, count(*) OVER (PARTITION BY floor_id, camera_id) AS cells
    FROM (SELECT DISTINCT floor_id, camera_id, floor(x) AS cell_x, floor(y) AS cell_y FROM points)
)
SELECT floor_id, a.camera_id AS camera_a, b.camera_id AS camera_b, a.cells AS cells_a,
    b.cells AS cells_b, count(*) AS shared_cells,
    shared_cells / (cells_a + cells_b - shared_cells) AS jaccard,
    shared_cells / least(cells_a, cells_b) AS containment
FROM footprints a JOIN footprints b USING (floor_id, cell_x, cell_y)
WHERE a.camera_id < b.camera_id GROUP BY 1, 2, 3, 4, 5
