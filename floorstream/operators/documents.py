"""Build floor and camera documents from valid frames.

A document has attributes, taken from the latest frame in frame order, and a history with one entry
per frame. Histories are stored as one row per entry and nested only in chunks of bounded size,
because a busy floor's history would be too large for a single row.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    concat,
    count,
    floor,
    isnull,
    lit,
    lpad,
    max_by,
    row_number,
    sort_array,
    struct,
    when,
    zeroifnull,
)

from floorstream.distributed.sequences import (
    Order,
    Sample,
    has_long_sequence,
    sequence_sort_key,
    count_before,
    scan,
)
from floorstream.distributed.slices import (
    slice_by_boundaries,
    sample_sort_keys,
    is_sampled,
)
from floorstream.functions import struct_of
from floorstream.functions.times import utc_date, utc_hour
from floorstream.operators.frames import FRAME_ORDER
from floorstream.storage.scratch import materialize

EVENTS_PER_PAGE = 500
ENTRIES_PER_PART = 100_000

_HISTORY_SORT_COLUMNS = ("stored_index", *FRAME_ORDER)


def heatmap_points(frames: DataFrame) -> DataFrame:
    """Add ``coordinates``: the world position of every detection, in order and regardless of class."""
    return frames.withColumn("coordinates", col("objects.world_coordinates"))


def floor_entries(valid_frames: DataFrame) -> DataFrame:
    """Return one heatmap history entry per valid frame, including frames with no detections."""
    return heatmap_points(valid_frames).select(
        "floor_id", *_default_import_columns(), *FRAME_ORDER, "coordinates"
    )


def camera_events(valid_frames: DataFrame) -> DataFrame:
    """Return one camera history event per valid frame, with its full detections."""
    return valid_frames.select(
        *_default_import_columns(), *FRAME_ORDER, "version", "objects"
    )


def floor_latest(valid_frames: DataFrame) -> DataFrame:
    """Return each floor's attributes from its ``last_frame``, and its frame count as ``frames``.

    Nulls in the latest frame overwrite earlier values; late-arriving frames overwrite nothing.
    """
    latest = _latest_attributes(
        "location_id", "location.level", "location.world_coordinates"
    )
    floors = valid_frames.groupBy("floor_id").agg(
        latest.alias("latest"), count("*").alias("frames")
    )
    return floors.select("floor_id", "latest.*", "frames")


def camera_latest(valid_frames: DataFrame) -> DataFrame:
    """Return each camera's attributes and floor from its ``last_frame``, with frame and floor counts."""
    latest = _latest_attributes(
        "sensor.description", "sensor.local_coordinates", "analytics_module", "floor_id"
    )
    return (
        valid_frames.groupBy("camera_id", "floor_id")
        .agg(latest.alias("latest"), count("*").alias("frames"))
        .groupBy("camera_id")
        .agg(
            max_by("latest", "latest.last_frame").alias("latest"),
            F.sum("frames").alias("frames"),
            count("*").alias("floors"),
        )
        .select("camera_id", "latest.*", "frames", "floors")
    )


def with_history_position(
    history: DataFrame, *keys: str, sample: Sample = None
) -> DataFrame:
    """Add each entry's zero-based ``position`` among the entries with the same keys.

    Entries imported from a legacy store keep their order and precede those derived from frames.
    """
    return scan(history, keys, _history_order(), sample, position=count_before())


def floor_heatmap_history(
    entries: DataFrame, part_size: int | None = None
) -> DataFrame:
    """Nest floor entries as ``heatmap_datapoints``, one document per floor and ``bucket``.

    The bucket is the UTC hour, like ``2024-03-04T09``, or ``untimed``. A frozen or missing clock
    can put any number of frames in one bucket. If the sink limits document size, set ``part_size``
    to split each document into chunks of at most that many entries, numbered by ``part``.
    """
    day = utc_date("frame_time").cast("string")
    hour = utc_hour("frame_time").cast("string")
    bucket = coalesce(concat(day, lit("T"), lpad(hour, 2, "0")), lit("untimed"))
    group_keys = ["floor_id", "bucket"]
    bucketed = entries.withColumn("bucket", bucket)
    entry = struct_of(coordinates="coordinates", timestamp="frame_time")
    datapoints_agg = _collect_sorted(entry).alias("heatmap_datapoints")
    if part_size is None:
        return bucketed.groupBy(*group_keys).agg(datapoints_agg)
    return _nest_in_chunks(bucketed, group_keys, "part", part_size, datapoints_agg)


def camera_event_history(
    events: DataFrame, page_size: int = EVENTS_PER_PAGE
) -> DataFrame:
    """Nest camera events as ``events``, one document per camera and ``page``, across its floors."""
    event = struct(
        "frame_id", "version", col("frame_time").alias("timestamp"), "objects"
    )
    events_agg = _collect_sorted(event).alias("events")
    return _nest_in_chunks(events, ["camera_id"], "page", page_size, events_agg)


def _default_import_columns() -> list[Column]:
    return [
        lit(None).cast("int").alias("stored_index"),
        lit(False).alias("stored_as_null"),
    ]


def _latest_attributes(*attributes: str) -> Column:
    sort_key = struct(*FRAME_ORDER)
    return max_by(struct(*attributes, sort_key.alias("last_frame")), sort_key)


def _history_order() -> Order:
    return (isnull("stored_index"), *_HISTORY_SORT_COLUMNS)


def _nest_in_chunks(
    history: DataFrame,
    keys: Sequence[str],
    chunk_col: str,
    chunk_size: int,
    agg_expr: Column,
) -> DataFrame:
    """Aggregate each key's entries in chunks of ``chunk_size``, numbered in ``chunk_col``.

    Numbering and nesting share a single shuffle. If any history is long, the data is first sliced
    at chunk boundaries, which are computed from the key and sort columns only.
    """
    sort_key = sequence_sort_key(keys, _history_order())
    position = col("position")
    sliced = history.withColumns({"_slice": lit(0), "before": lit(0)})
    sampled_keys = sample_sort_keys(
        history, sort_key, is_sampled("stored_index", "record_id")
    )
    if has_long_sequence(sampled_keys):
        key_rows = history.select(*dict.fromkeys([*keys, *_HISTORY_SORT_COLUMNS]))
        indexed_keys = with_history_position(key_rows, *keys, sample=sampled_keys)
        boundaries = indexed_keys.filter((position > 0) & (position % chunk_size == 0))
        sliced = slice_by_boundaries(
            history,
            sort_key,
            materialize(boundaries.select(sort_key.alias("place"), position)),
        )
        slice_offset = when(
            col("_boundary.place.key") == sort_key["key"], col("_boundary.position")
        )
        sliced = sliced.withColumn("before", zeroifnull(slice_offset))
    slice_row_number = row_number().over(
        Window.partitionBy(*keys, "_slice").orderBy(*_history_order())
    )
    chunk_index = floor((col("before") + slice_row_number - 1) / chunk_size).cast("int")
    chunks = sliced.withColumn(chunk_col, chunk_index).groupBy(
        *keys, "_slice", chunk_col
    )
    return chunks.agg(agg_expr).drop("_slice")


def _collect_sorted(entry: Column) -> Column:
    """Collect a group's entries into an array in history order. The group size must be bounded."""
    nullable_entry = when(~col("stored_as_null"), entry).alias("entry")
    return sort_array(collect_list(struct(*_history_order(), nullable_entry)))["entry"]
