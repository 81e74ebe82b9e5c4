-- uses: payloads
WITH nodes AS (
    SELECT topic, record_id, received_at,
        replace(regexp_replace(node.fullkey[3:], '\[\d+\]', '[]', 'g'), '"', '') AS path,
        CASE
            WHEN node.type = 'VARCHAR' THEN 'string'
            WHEN node.type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
            ELSE lower(node.type)
        END AS json_type
    FROM payloads, json_tree(document) node WHERE source = 'live' AND node.fullkey != '$'
)
SELECT topic, path, json_type, count(*) AS occurrences, count(DISTINCT record_id) AS messages,
    min(received_at) AS first_received_at,
    regexp_full_match(path, concat_ws('|',
        'version|id|@?timestamp',
        'location(\.(id|floor|level|world_coordinates(\.[xy])?))?',
        'sensor(\.(id|description|local_coordinates(\.[xy])?))?',
        'analyticsModule(\.(id|description|source|version))?',
        'objects(\[\](\.(id|direction|orientation|type))?)?',
        'objects\[\]\.(local|world)_coordinates(\.[xy])?',
        'objects\[\]\.(event_type(\.(id|type))?|bbox(\.(tl|br)[xy])?)')) AS declared
FROM nodes GROUP BY topic, path, json_type
