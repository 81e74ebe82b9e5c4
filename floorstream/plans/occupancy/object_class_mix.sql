-- uses: detections
WITH labelled AS (
    SELECT floor_id, frame_time::DATE AS frame_day, record_id, [
        coalesce(nullif(translate(
            trim(text, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'
        ), ''), 'unknown')
        FOR text IN [type, event_type.type]
    ] AS labels
    FROM detections WHERE is_distinct
)
SELECT floor_id, frame_day, labels[1] AS object_type, labels[2] AS event_type,
    count(*) AS detections, count(DISTINCT record_id) AS frames,
    count(*) / sum(count(*)) OVER (PARTITION BY floor_id, frame_day) AS share
FROM labelled GROUP BY floor_id, frame_day, labels
