-- uses: valid_frames
WITH numbered AS (
    SELECT *, coalesce(strftime(frame_time, '%Y-%m-%dT%H'), 'untimed') AS bucket,
        row_number() OVER (PARTITION BY floor_id, bucket ORDER BY place) - 1 AS entry_index,
        count(*) OVER (PARTITION BY floor_id, bucket) AS entries
    FROM valid_frames
)
SELECT floor_id, bucket, entry_index, frame_time AS entry_time, entries, object_index,
    unnest(objects[object_index + 1].world_coordinates)
FROM (
    SELECT *, unnest(if(object_count > 0, range(object_count), [-1])) AS object_index FROM numbered
)
