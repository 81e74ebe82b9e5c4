"""Apply deduplication decisions to the source table."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bool_or, col, struct, xxhash64

from floorstream.distributed.lookups import top_n_per_key
from floorstream.llm.texts import sanitize_text


def text_hash() -> Column:
    """Hash the text to distinguish rows that share a ``doc_id``."""
    return xxhash64(sanitize_text()).alias("text_hash")


def apply_dedup_decisions(documents: DataFrame, decisions: DataFrame) -> DataFrame:
    """Drop documents whose (``doc_id``, ``text_hash``) key has decisions but none marked ``kept``.

    All columns are preserved. Rows that share a key are deduplicated, using a hash of all columns
    as the tiebreaker.
    """
    decisions_by_key = decisions.groupBy(struct("doc_id", "text_hash").alias("key"))
    rejected = decisions_by_key.agg(bool_or("kept").alias("kept")).filter(~col("kept"))
    key = struct(col("doc_id").cast("bigint").alias("doc_id"), text_hash()).alias("key")
    keyed = documents.select(key, struct("*").alias("row"))
    deduplicated = top_n_per_key(
        keyed, ["key"], [xxhash64(col("row").cast("string"))], 1
    )
    return deduplicated.join(rejected, "key", "left_anti").select("row.*")
