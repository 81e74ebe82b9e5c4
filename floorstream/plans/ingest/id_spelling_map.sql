-- uses: archived_frames
WITH used AS (
    SELECT unnest(['location', 'floor', 'camera']) AS kind,
        unnest([location.id, location.floor, sensor.id]) AS raw_id,
        unnest([location_id, floor_id, camera_id]) AS canonical_id
    FROM archived_frames
)
SELECT kind, raw_id, canonical_id, count(*) AS frames,
    nullif(count(canonical_id) OVER (PARTITION BY kind, canonical_id), 0) AS spellings
FROM used WHERE raw_id IS NOT NULL GROUP BY kind, raw_id, canonical_id
