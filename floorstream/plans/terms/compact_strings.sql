-- uses: json_frames
-- Every string of a compact message, decoded.
WITH strings AS (
    SELECT record_id, listed.key::INT AS object_index, string_split(listed.value ->> '$', '|') AS t
    FROM json_frames, json_each(frame, '$.objects') listed
    WHERE source = 'compact' AND json_type(frame, '$.objects') = 'ARRAY'
),
aligned AS (
    SELECT record_id, object_index, len(t) AS layout,
        CASE len(t)
            WHEN 13 THEN t
            WHEN 10 THEN ['', t[1], ''] || t[2:5] || ['', ''] || t[6:9]
        END AS tokens,
        tokens[4:9] || string_split(tokens[12], ',') || string_split(tokens[13], ',') AS texts,
        list_transform(texts, lambda text: try_cast(text AS DOUBLE)) AS n,
        list_transform(n[1:4], lambda corner: try_cast(trunc(corner) AS INT)) AS corners
    FROM strings
)
SELECT record_id, object_index, layout,
    tokens IS NULL
        OR len(string_split(tokens[12], ',')) != 2
        OR len(string_split(tokens[13], ',')) != 2
        OR NOT list_bool_and(list_transform(
            texts,
            lambda text: regexp_full_match(text, '([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?)?')))
        OR len(list_filter(n, lambda number: isinf(number))) > 0
        OR list_count(corners) != list_count(n[1:4]) AS is_broken,
    {
        id: nullif(tokens[2], ''), direction: n[5], orientation: n[6], type: nullif(tokens[10], ''),
        local_coordinates: {x: n[7], y: n[8]}, world_coordinates: {x: n[9], y: n[10]},
        event_type: {id: NULL::VARCHAR, type: nullif(tokens[1], '')},
        bbox: {tlx: corners[1], tly: corners[2], brx: corners[3], bry: corners[4]}
    } AS detection
FROM aligned
