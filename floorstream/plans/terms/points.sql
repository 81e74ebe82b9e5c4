-- uses: detections
-- The detections that have a usable world position.
SELECT *, world_coordinates.x AS x, world_coordinates.y AS y FROM detections
WHERE x BETWEEN -1e9 AND 1e9 AND y BETWEEN -1e9 AND 1e9
