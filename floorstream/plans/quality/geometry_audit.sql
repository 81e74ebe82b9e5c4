-- uses: detections
WITH marked AS (
    SELECT camera_id, frame_time,
        CASE
            WHEN list_count([bbox.tlx, bbox.tly, bbox.brx, bbox.bry]) < 4 THEN 'missing'
            WHEN bbox.tlx >= bbox.brx OR bbox.tly >= bbox.bry THEN 'inverted'
            WHEN least(bbox.tlx, bbox.tly, bbox.brx, bbox.bry) < 0
                OR bbox.brx > 1920 OR bbox.bry > 1080 THEN 'outside'
        END AS box,
        len([v FOR v IN [w.x, w.y, l.x, l.y, origin.x, origin.y] IF abs(v) <= 1e9]) = 6
            AS is_checked,
        is_checked
            AND greatest(abs(w.x - (origin.x + l.x)), abs(w.y - (origin.y + l.y))) > 0.01
            AS is_shifted
    FROM (SELECT *, world_coordinates AS w, local_coordinates AS l FROM detections)
    WHERE frame_time IS NOT NULL
)
SELECT camera_id, frame_time::DATE AS frame_day, count(*) AS detections,
    count(*) FILTER (box = 'missing') AS missing_boxes,
    count(*) FILTER (box = 'inverted') AS inverted_boxes,
    count(*) FILTER (box = 'outside') AS outside_boxes,
    count(*) FILTER (NOT is_checked) AS unchecked_positions,
    count(*) FILTER (is_shifted) AS shifted_positions,
    min(frame_time) FILTER (is_shifted) AS first_shifted_at
FROM marked GROUP BY ALL
