"""Builders for test frames, messages and documents. All IDs, names and positions are synthetic."""

import json
from collections.abc import Iterable
from datetime import UTC, datetime, timedelta

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from floorstream import schema

# A Monday.
START = datetime(2024, 3, 4, 9, tzinfo=UTC)
SITE = "aaaaaaaa-0000-4000-8000-000000000001"


def floor_id(number: int) -> str:
    return f"bbbbbbbb-0000-4000-8000-{number:012x}"


def camera_id(number: int) -> str:
    return f"cccccccc-0000-4000-8000-{number:012x}"


def at(seconds: float | None) -> datetime | None:
    """Return the timestamp ``seconds`` after ``START``."""
    return None if seconds is None else START + timedelta(seconds=seconds)


def xy(x: float | None, y: float | None) -> dict:
    return {"x": x, "y": y}


def detection(x=1.0, y=2.0, id="-1", box=(10, 20, 110, 320), **changes) -> dict:
    """Build a person detection with equal local and world coordinates (floor origin at (0, 0))."""
    return {
        "id": id,
        "direction": 90.0,
        "orientation": 45.0,
        "type": "Person",
        "local_coordinates": xy(x, y),
        "world_coordinates": xy(x, y),
        "event_type": {"id": "e1", "type": "seen"},
        "bbox": box and dict(zip(("tlx", "tly", "brx", "bry"), box, strict=True)),
    } | changes


def frame(
    seconds=0.0, objects=(), camera=1, floor=1, level="1", label="Door", **changes
) -> dict:
    """Build a valid frame that is received one second after capture."""
    return {
        "topic": "server-1",
        "received_at": at((seconds or 0) + 1),
        "version": "4.0",
        "frame_id": int((seconds or 0) * 10),
        "frame_time": at(seconds),
        "location": {
            "id": SITE,
            "floor": floor_id(floor) if isinstance(floor, int) else floor,
            "level": level,
            "world_coordinates": xy(0.0, 0.0),
        },
        "sensor": {
            "id": camera_id(camera) if isinstance(camera, int) else camera,
            "description": label,
            "local_coordinates": xy(3.0, 4.0),
        },
        "analytics_module": {
            "id": "",
            "description": "finder",
            "source": "edge",
            "version": "1",
        },
        "objects": None if objects is None else list(objects),
    } | changes


def as_sent(typed: dict) -> dict:
    """Convert a typed frame to the camera's wire format."""
    frame_time = typed["frame_time"]
    return {
        "version": typed["version"],
        "id": typed["frame_id"],
        "timestamp": frame_time and frame_time.isoformat(),
        "location": typed["location"],
        "sensor": typed["sensor"],
        "analyticsModule": typed["analytics_module"],
        "objects": typed["objects"],
    }


def payload(typed: dict | None = None, **changes) -> bytes:
    """Serialize a frame to JSON; ``changes`` override or add JSON fields."""
    return json.dumps(as_sent(typed or frame()) | changes).encode()


def message(
    number: int, content: bytes | None, topic: str = "server-1", **changes
) -> dict:
    return {
        "message_id": number,
        "topic": topic,
        "received_at": at(number),
        "message_key": None,
        "payload": content,
    } | changes


def arrow_table(rows: Iterable[dict], schema_ddl: str) -> pa.Table:
    return pa.Table.from_pylist(
        list(rows), to_arrow_schema(StructType.fromDDL(schema_ddl))
    )


def table(spark: SparkSession, rows: Iterable[dict], schema_ddl: str) -> DataFrame:
    return spark.createDataFrame(arrow_table(rows, schema_ddl), schema_ddl)


def frames_table(
    spark: SparkSession, frames: Iterable[dict], first_id: int = 0
) -> DataFrame:
    """Build a frames DataFrame where ``record_id`` defaults to ``first_id`` plus the row index."""
    rows = (
        {"record_id": record_id} | row for record_id, row in enumerate(frames, first_id)
    )
    return table(spark, rows, schema.FRAME)


def messages_table(
    spark: SparkSession,
    payloads: Iterable[bytes | None],
    first_id: int = 0,
    **overrides,
) -> DataFrame:
    """Build a messages DataFrame with sequential ``message_id`` values from ``first_id``."""
    rows = (message(*pair, **overrides) for pair in enumerate(payloads, first_id))
    return table(spark, rows, schema.MESSAGE)
