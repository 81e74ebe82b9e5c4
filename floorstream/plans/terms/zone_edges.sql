-- The edges of the usable zones, each from corner a to corner b.
SELECT zone_id, zone_name, zone_kind,
    try_cast(floor_text.replace('urn:', '').replace('uuid:', '').trim('{}').replace('-', '')
        .regexp_extract('^[0-9a-fA-F]{32}$') AS UUID)::VARCHAR AS floor_id,
    unnest(outline) AS a, unnest(outline[2:] || outline[:1]) AS b
FROM floor_zones
WHERE len(outline) >= 3
    AND len(outline) = len(list_filter(outline, lambda c: abs(c.x) <= 1e9 AND abs(c.y) <= 1e9))
