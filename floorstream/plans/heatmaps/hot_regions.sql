-- uses: points
WITH RECURSIVE cells AS (
    SELECT floor_id, floor(x)::BIGINT AS cell_x, floor(y)::BIGINT AS cell_y, count(*) AS points
    FROM points GROUP BY ALL
),
hot AS (FROM cells QUALIFY points >= 2 * avg(points) OVER (PARTITION BY floor_id)),
reached AS (
    SELECT floor_id, cell_x, cell_y, [cell_x, cell_y] AS origin FROM hot
    UNION
    SELECT h.floor_id, h.cell_x, h.cell_y, r.origin
    FROM reached r JOIN hot h
        ON h.floor_id = r.floor_id
        AND abs(h.cell_x - r.cell_x) <= 1 AND abs(h.cell_y - r.cell_y) <= 1
    WHERE r.origin < [h.cell_x, h.cell_y]
),
named AS (SELECT floor_id, cell_x, cell_y, min(origin) AS name FROM reached GROUP BY ALL)
SELECT floor_id, cell_x, cell_y, points, name[1] AS region_x, name[2] AS region_y,
    count(*) OVER region AS region_cells, sum(points) OVER region AS region_points
FROM hot JOIN named USING (floor_id, cell_x, cell_y) WINDOW region AS (PARTITION BY floor_id, name)
