"""Encode and decode frames in the low-bandwidth compact format, with one string per detection."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, exists, get, transform

from floorstream import schema
from floorstream.functions import evaluate_once
from floorstream.functions.compact import (
    SHORT_LAYOUT,
    decode_detections,
    encode_detection,
    token_count,
)
from floorstream.functions.geometry import is_valid_position
from floorstream.operators.frames import detections, valid_frames
from floorstream.operators.parsing import CORRUPT, read_frames, reject


def encode_frames(frames: DataFrame) -> DataFrame:
    """Encode each detection as a compact string, leaving the other columns unchanged."""
    return frames.withColumn("objects", transform("objects", encode_detection))


def read_compact_dump(messages: DataFrame) -> DataFrame:
    """Deduplicate a dump by ``message_id`` and parse it with :func:`read_compact_frames`."""
    return read_compact_frames(messages.dropDuplicates(["message_id"]))


def read_compact_frames(messages: DataFrame) -> DataFrame:
    """Parse a batch or stream of compact messages into typed frames with a rejection ``reason``.

    One malformed string marks its whole message as ``corrupt``. ``layouts`` records the token count
    of each detection, since the short layout is less precise.
    """
    decoded_frames = (
        read_frames(messages, schema.JSON_COMPACT_FRAME)
        .withColumn("layouts", transform("objects", token_count))
        .withColumn("objects", evaluate_once(decode_detections("objects")))
    )
    return reject(
        decoded_frames, exists("objects", lambda detection: detection.isNull()), CORRUPT
    )


def detections_with_layout(decoded_frames: DataFrame) -> DataFrame:
    """Explode decoded frames into detections, each with the ``layout`` it was sent in."""
    layout = get("layouts", "object_index")
    return detections(decoded_frames).withColumn("layout", layout).drop("layouts")


def repair_positions(decoded_frames: DataFrame) -> DataFrame:
    """Recompute short-layout world positions as floor origin plus local position.

    That layout keeps six significant digits, so the rounding error is metres for a world position
    but under a millimetre for a local one. ``shift_x`` and ``shift_y`` are the corrections.
    """
    origin = col("location.world_coordinates")
    local = col("local_coordinates")
    world_x = origin["x"] + local["x"]
    world_y = origin["y"] + local["y"]
    return (
        detections_with_layout(valid_frames(decoded_frames))
        .filter(
            (col("layout") == len(SHORT_LAYOUT))
            & is_valid_position(origin)
            & is_valid_position(local)
        )
        .select(
            col("record_id").alias("message_id"),
            "object_index",
            "floor_id",
            world_x.alias("world_x"),
            world_y.alias("world_y"),
            (world_x - col("world_coordinates.x")).alias("shift_x"),
            (world_y - col("world_coordinates.y")).alias("shift_y"),
        )
    )
