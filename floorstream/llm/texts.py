"""Pass whole texts to Python workers in Arrow blocks of bounded size."""

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, make_valid_utf8

from floorstream.functions import ColumnOrName, as_column
from floorstream.llm.arrays import batch_slices

BLOCK_BYTES = 2 * 1024 * 1024
_BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


class WorkerSingleton:
    """An object built once per Python worker from broadcast arguments and reused across tasks."""

    def __init__(self, spark: SparkSession, factory: Callable, *arguments):
        self._build = factory
        self._broadcast = spark.sparkContext.broadcast({"arguments": arguments})

    def get(self):
        """Return this worker's instance, building it on first use."""
        state = self._broadcast.value
        if "built" not in state:
            state["built"] = self._build(*state["arguments"])
        return state["built"]


def use_small_batches(spark: SparkSession) -> None:
    """Lower the session's Arrow batch size limit, unless one is already configured.

    Spark's default batches are buffered several times over, all outside the executor's heap.
    """
    if spark.conf.get(_BATCH_BYTES_CONFIG_KEY, None) is None:
        spark.conf.set(_BATCH_BYTES_CONFIG_KEY, 4 * BLOCK_BYTES)


def sanitize_text(text: ColumnOrName = "text") -> Column:
    """Coerce text to valid UTF-8 and replace nulls with empty strings, as all operators expect."""
    return coalesce(make_valid_utf8(as_column(text).cast("string")), lit(""))


def select_ids_and_texts(documents: DataFrame, *extra_cols: Column) -> DataFrame:
    """Select ``doc_id`` as bigint, the sanitized ``text`` and any extra columns."""
    return documents.select(
        col("doc_id").cast("bigint"), sanitize_text().alias("text"), *extra_cols
    )


def iter_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split record batches into non-empty blocks of bounded ``text`` size."""
    for batch in batches:
        for block_slice in _block_slices(batch["text"]):
            yield batch[block_slice]


def iter_value_blocks(values: pa.Array) -> Iterator[pa.Array]:
    """Split a string or binary array into blocks of bounded size."""
    return (values[block_slice] for block_slice in _block_slices(values))


def map_blocks(
    df: DataFrame, func: Callable[[pa.RecordBatch], pa.RecordBatch], schema: str
) -> DataFrame:
    """Map each block of a DataFrame with a ``text`` column to rows of the given schema."""
    return df.mapInArrow(lambda batches: map(func, iter_blocks(batches)), schema)


def apply_blockwise(
    func: Callable[[pa.Array], pa.Array], column: Column, return_type: str
) -> Column:
    """Apply ``func`` block by block, as an Arrow UDF, to a non-null string or binary column."""

    def apply_to_blocks(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for values in batches:
            yield from map(func, iter_value_blocks(values))

    return arrow_udf(apply_to_blocks, return_type)(column)


def _block_slices(values: pa.Array) -> Iterator[slice]:
    return batch_slices(pc.binary_length(values).to_numpy(), BLOCK_BYTES)
