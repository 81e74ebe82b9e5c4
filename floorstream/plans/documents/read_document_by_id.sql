-- uses: valid_frames, detections
WITH entries AS (
    SELECT 'floor' AS kind, floor_id AS document_id, [location_id, location.level] AS attributes,
        record_id, place, frame_time, NULL::INT AS frame_id
    FROM valid_frames
    UNION ALL
    SELECT 'camera', camera_id, [floor_id, sensor.description],
        record_id, place, frame_time, frame_id
    FROM valid_frames
),
busiest AS (
    SELECT kind, document_id, arg_max(attributes, place) AS attributes
    FROM entries GROUP BY kind, document_id
    QUALIFY row_number() OVER (PARTITION BY kind ORDER BY count(*) DESC, document_id) = 1
),
in_range AS (
    SELECT kind, document_id, record_id, frame_time AS entry_time, frame_id,
        row_number() OVER (PARTITION BY kind, document_id ORDER BY place) - 1 AS entry_index
    FROM entries WHERE frame_time >= '2024-03-06 12:00:00Z' AND frame_time < '2024-03-13 12:00:00Z'
)
SELECT kind, document_id, attributes[1] AS parent_id, attributes[2] AS label,
    coalesce(entry_index, -1) AS entry_index, entry_time, frame_id,
    coalesce(object_index, -1) AS object_index, world_coordinates.x, world_coordinates.y
FROM busiest LEFT JOIN in_range USING (kind, document_id) LEFT JOIN detections USING (record_id)
