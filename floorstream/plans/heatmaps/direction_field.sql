-- uses: points
WITH sectors AS (
    SELECT floor_id, floor(x / 2)::BIGINT AS cell_x, floor(y / 2)::BIGINT AS cell_y,
        (floor((direction + 22.5) / 45)::BIGINT % 8 + 8) % 8 AS sector, count(*) AS seen
    FROM points WHERE direction BETWEEN -1e9 AND 1e9 GROUP BY ALL
),
led AS (
    SELECT *, first(sector) OVER (
        PARTITION BY floor_id, cell_x, cell_y ORDER BY seen DESC, sector) AS main_sector
    FROM sectors
)
SELECT floor_id, cell_x, cell_y, sum(seen) AS points, main_sector,
    max(seen) / sum(seen) AS main_share,
    coalesce(sum(seen) FILTER (abs(sector - main_sector) = 4), 0) / sum(seen) AS counter_share
FROM led GROUP BY ALL
