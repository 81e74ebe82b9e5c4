-- uses: sent_frames
-- Each valid frame of the floor streams, once for its floor's document and once for its camera's.
SELECT *, row_number() OVER (
    PARTITION BY kind, document_id
    ORDER BY frame_time DESC NULLS LAST, frame_id DESC NULLS LAST, camera_id DESC, record_id DESC
) = 1 AS is_last
FROM (
    SELECT *, unnest(['floor', 'camera']) AS kind, unnest([floor_id, camera_id]) AS document_id
    FROM sent_frames WHERE source = 'floor' AND reason IS NULL
)
