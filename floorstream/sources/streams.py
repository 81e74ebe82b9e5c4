"""Streaming message sources backed by Kafka or a landing directory.

An *address* is ``kafka://host:port[,host:port][/topic[,topic]]`` or a directory of Parquet files.
Both produce messages with the :data:`floorstream.schema.MESSAGE` schema.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull, lit, shiftleft

from floorstream import schema
from floorstream.functions.text import topic_folder
from floorstream.operators.parsing import read_frames
from floorstream.schema import FLOOR_TOPIC_PREFIX

_KAFKA_SCHEME = "kafka://"
# Number of low bits of a message id that hold the Kafka offset. The high bits hold the partition.
_OFFSET_BITS = 48


@dataclass(frozen=True)
class KafkaAddress:
    """The brokers and topics of a ``kafka://`` address."""

    servers: str
    topics: tuple[str, ...] = ()

    @classmethod
    def parse(cls, address: str) -> "KafkaAddress | None":
        """Parse a ``kafka://`` address, or return ``None`` for any other address."""
        if not address.startswith(_KAFKA_SCHEME):
            return None
        servers, _, topics = address.removeprefix(_KAFKA_SCHEME).partition("/")
        return cls(servers, tuple(filter(None, topics.split(","))))

    def reader_options(self) -> dict[str, str]:
        """Return options that subscribe to ``topics``, or to all floor topics if it is empty.

        A job's first run starts from the earliest offsets; later runs resume from the checkpoint.
        """
        if self.topics:
            subscription = {"subscribe": ",".join(self.topics)}
        else:
            subscription = {"subscribePattern": f"{FLOOR_TOPIC_PREFIX}.*"}
        brokers = {"kafka.bootstrap.servers": self.servers}
        return {**brokers, **subscription, "startingOffsets": "earliest"}


def raw_stream(
    spark: SparkSession, address: str, options: Mapping[str, str] | None = None
) -> DataFrame:
    """Stream raw camera server messages, passing ``options`` (e.g. a rate limit) to the source."""
    kafka = KafkaAddress.parse(address)
    if kafka is None:
        return (
            spark.readStream.schema(schema.MESSAGE)
            .options(**options or {})
            .parquet(address)
        )
    if not kafka.topics:
        raise ValueError(f"{address} names no camera server topic.")
    return _read_kafka_stream(spark, kafka, options)


def frame_stream(
    spark: SparkSession, address: str, options: Mapping[str, str] | None = None
) -> DataFrame:
    """Stream camera server messages as typed frames, with a ``reason`` where parsing fails."""
    return read_frames(raw_stream(spark, address, options)).drop("key", "value")


def floor_stream(
    spark: SparkSession,
    address: str,
    topics: Sequence[str] = (),
    options: Mapping[str, str] | None = None,
) -> DataFrame:
    """Stream routed messages for the given floor topics, or for all floors.

    When reading the router's output directory, partitions of other topics are pruned.
    """
    kafka = KafkaAddress.parse(address)
    if kafka is not None:
        subscription = KafkaAddress(kafka.servers, tuple(topics) or kafka.topics)
        return _read_kafka_stream(spark, subscription, options)
    reader = spark.readStream.schema(f"{schema.MESSAGE}, stream string").options(
        **options or {}
    )
    messages = reader.parquet(address)
    if topics:
        partition_values = [topic_folder(lit(topic)) for topic in topics]
        messages = messages.filter(
            isnull("stream") | col("stream").isin(partition_values)
        )
    return subscribe(messages.drop("stream"), topics)


def subscribe(messages: DataFrame, topics: Sequence[str] = ()) -> DataFrame:
    """Filter messages to the given topics, or to all floor topics if none are given."""
    topic = col("topic")
    return messages.filter(
        topic.isin(*topics) if topics else topic.startswith(FLOOR_TOPIC_PREFIX)
    )


def from_kafka_records(records: DataFrame) -> DataFrame:
    """Convert Kafka source rows to messages with ids that are unique within each topic."""
    message_id = shiftleft(col("partition").cast("bigint"), _OFFSET_BITS) + col(
        "offset"
    )
    return records.select(
        message_id.alias("message_id"),
        "topic",
        col("timestamp").alias("received_at"),
        col("key").alias("message_key"),
        col("value").alias("payload"),
    )


def _read_kafka_stream(
    spark: SparkSession, kafka: KafkaAddress, options: Mapping[str, str] | None
) -> DataFrame:
    # Without minPartitions, a single task would parse everything in a busy server's partition.
    default_options = {"minPartitions": spark.sparkContext.defaultParallelism}
    source_options = {**default_options, **kafka.reader_options(), **(options or {})}
    return from_kafka_records(
        spark.readStream.format("kafka").options(**source_options).load()
    )
