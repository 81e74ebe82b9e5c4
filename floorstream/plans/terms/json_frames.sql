-- uses: payloads
-- Every JSON frame, with a fault if any frame of its message or file has a field of a wrong type.
WITH frames AS (
    SELECT *, NULL::INT AS frame_index, document AS frame FROM payloads WHERE source != 'file'
    UNION ALL
    SELECT p.*, listed.key::INT, listed.value
    FROM payloads p, json_each(document, '$.cameras') listed
    WHERE source = 'file' AND json_type(document, '$.cameras') = 'ARRAY' AND listed.type != 'NULL'
),
nodes AS (
    SELECT source, record_id, node.type, node.value ->> '$' AS text,
        replace(regexp_replace(node.fullkey, '\[\d+\]', '[]', 'g'), '"', '') AS path
    FROM frames, json_tree(frame) node
    WHERE node.type != 'NULL'
),
mistyped AS (
    SELECT DISTINCT source, record_id, 'corrupt' AS type_fault FROM nodes
    WHERE CASE
        WHEN path = '$.objects' THEN type != 'ARRAY'
        WHEN source = 'compact' AND path LIKE '$.objects[]%' THEN false
        WHEN path IN (
            '$', '$.location', '$.location.world_coordinates', '$.sensor',
            '$.sensor.local_coordinates', '$.analyticsModule', '$.objects[]',
            '$.objects[].local_coordinates', '$.objects[].world_coordinates',
            '$.objects[].event_type', '$.objects[].bbox'
        ) THEN type != 'OBJECT'
        WHEN regexp_full_match(path, '\$\.(id|objects\[\]\.bbox\.(tl|br)[xy])')
            THEN type NOT IN ('BIGINT', 'UBIGINT') OR try_cast(text AS INT) IS NULL
        WHEN regexp_full_match(path, '\$\.objects\[\]\.(direction|orientation)')
            OR regexp_full_match(path, '\$\.objects\[\]\.(local|world)_coordinates\.[xy]')
            OR regexp_full_match(path, '\$\.(location\.world|sensor\.local)_coordinates\.[xy]')
            THEN type NOT IN ('BIGINT', 'UBIGINT', 'DOUBLE')
        WHEN path IN ('$.timestamp', '$.@timestamp')
            THEN type != 'VARCHAR' OR try_cast(text AS TIMESTAMPTZ) IS NULL
    END
)
SELECT source, record_id, topic, received_at, record_key, payload_bytes, frame_index,
    coalesce(fault, type_fault) AS fault,
    CASE WHEN type_fault IS NULL THEN frame END AS frame
FROM frames LEFT JOIN mistyped USING (source, record_id)
