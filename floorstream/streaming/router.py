"""Route the raw streams from the camera servers into one stream per floor."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from floorstream.operators.compact import read_compact_frames
from floorstream.operators.parsing import read_frames
from floorstream.operators.routing import route_by_floor, routed_records
from floorstream.sinks.fanout import floor_fanout_sink
from floorstream.streaming.runner import start


def start_router(
    messages: DataFrame,
    target: str,
    checkpoint: str,
    interval: str | None = None,
    compact: bool = False,
) -> StreamingQuery:
    """Route each message to its floor's topic, or send a rejection record to the quarantine topic.

    The quarantine is an ordinary topic, so one stateless pass with one checkpoint handles both.
    With ``compact``, messages are read in the low-bandwidth format and written as full frames.
    """
    frames = read_compact_frames(messages) if compact else read_frames(messages)
    records = routed_records(route_by_floor(frames))
    return start(floor_fanout_sink(records, target), checkpoint, interval)
