"""Write each routed message to its destination topic."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, concat, lit, substr, when
from pyspark.sql.streaming import DataStreamWriter

from floorstream import schema
from floorstream.functions.text import canonical_id, topic_folder
from floorstream.sources.streams import KafkaAddress

_KAFKA_TOPIC_NAME = r"\A[A-Za-z0-9._-]{1,249}\z"
# Files split only at row group boundaries, so small groups let many tasks parse a busy floor.
_ROW_GROUP_BYTES = 8 * 1024 * 1024


def floor_fanout_sink(messages: DataFrame, target: str) -> DataStreamWriter:
    """Build a stream writer for Kafka (``kafka://host:port``) or Parquet partitioned by topic.

    Delivery is exactly-once for Parquet and at-least-once for Kafka.
    """
    kafka = KafkaAddress.parse(target)
    if kafka is not None:
        writer = to_kafka_records(messages).writeStream.format("kafka")
        return writer.option("kafka.bootstrap.servers", kafka.servers)
    # Rebalance so low-volume floors get one file per batch and skewed ones are split across tasks.
    output_df = messages.withColumn("stream", topic_folder(col("topic")))
    writer = output_df.hint("rebalance", "stream").writeStream.format("parquet")
    options = {"path": target, "parquet.block.size": _ROW_GROUP_BYTES}
    return writer.partitionBy("stream").options(**options)


def to_kafka_records(messages: DataFrame) -> DataFrame:
    """Convert messages to the schema of Spark's Kafka sink.

    Kafka rejects topic names with braces, colons or spaces, which would fail the router. Invalid
    names fall back to the topic for the floor's canonical id, or ``floor-raw-other`` without one.
    """
    topic = col("topic")
    floor_id = canonical_id(substr(topic, lit(len(schema.FLOOR_TOPIC_PREFIX) + 1)))
    fallback_topic = concat(
        lit(schema.FLOOR_TOPIC_PREFIX), coalesce(floor_id, lit("other"))
    )
    return messages.select(
        when(topic.rlike(_KAFKA_TOPIC_NAME), topic)
        .otherwise(fallback_topic)
        .alias("topic"),
        col("message_key").alias("key"),
        col("payload").alias("value"),
    )


def read_fanout(spark: SparkSession, folder: str) -> DataFrame:
    """Read the committed messages for all topics from the sink's output directory."""
    return (
        spark.read.schema(f"{schema.MESSAGE}, stream string")
        .parquet(folder)
        .drop("stream")
    )
