"""Ready-made reports over a folder with ``documents.parquet`` and ``labels.parquet``.

Each applies one operator, with the settings of the corpus pipeline, to all documents. Large
outputs are reported by their digests. Vocabularies come from the folder in ``TOKENIZER_DIR``.
"""

from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, length, sha2

from floorstream.llm import (
    bpe,
    exact_dedup,
    jaccard_join,
    language,
    line_dedup,
    packing,
    token_counts,
    token_files,
    toxicity,
)
from floorstream.llm.texts import use_small_batches
from floorstream.llm.tokenizing import ID_TYPE, resolve_tokenizer_path
from floorstream.storage.scratch import new_scratch_path

WORD_VOCABULARY = "word_bpe_49k.json"
BYTE_VOCABULARY = "byte_bpe_50k.json"
STREAM_END_ID = 2
PACKING_END_ID = 1
SEQUENCE_TOKENS = 4096
TOKEN_LIMIT = 512

# Reference DuckDB SQL for two of the queries, used by the tests to verify their results.
EXACT_DUPLICATE_GROUPS_SQL = (
    Path(__file__).with_name("exact_duplicate_groups.sql").read_text()
)
NEAR_DUPLICATE_COMPONENTS_SQL = (
    Path(__file__).with_name("near_duplicate_components.sql").read_text()
)


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Configure the session for small Arrow batches and read the corpus."""
    use_small_batches(spark)
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def stored_token_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the tokenized corpus as byte planes, read it back and summarize each document."""
    documents = read_documents(spark, data_dir)
    output_dir = new_scratch_path(spark, "tokens")
    token_files.write_token_files(
        documents, output_dir, resolve_tokenizer_path(WORD_VOCABULARY), STREAM_END_ID
    )
    stored = token_files.read_token_files(spark, output_dir)
    return stored.select("doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32"))


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document piece in the packed training sequences."""
    return piece_layout(build_training_sequences(read_documents(spark, data_dir))).drop(
        "ids"
    )


def byte_pair_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode each document, and return digests of the ids and the decoded text."""
    codec = bpe.BytePairCodec(spark, resolve_tokenizer_path(WORD_VOCABULARY))
    encoded = read_documents(spark, data_dir).select(
        "doc_id", codec.encode("text").alias("ids")
    )
    return encoded.select(
        "doc_id",
        (length("ids") / ID_TYPE.itemsize).cast("bigint").alias("n_tokens"),
        sha2("ids", 256).alias("ids_sha256"),
        sha2(codec.decode("ids"), 256).alias("decoded_sha256"),
    )


def texts_without_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove multi-line passages that already appear in an earlier text."""
    return line_dedup.remove_repeated_chunks(read_documents(spark, data_dir))


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the one retained among its exact duplicates, ignoring whitespace."""
    return exact_dedup.find_exact_duplicates(read_documents(spark, data_dir))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity and find toxic passages. A third of the labels is held out."""
    model = build_toxicity_model(spark, data_dir)
    scored = toxicity.score_toxicity(read_documents(spark, data_dir), model)
    predicted = (col("score") >= toxicity.THRESHOLD).cast("int").alias("predicted")
    return scored.select(
        "doc_id", _toxicity_is_held_out(), "score", predicted, "passages"
    )


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's connected component and degree in the near-duplicate graph."""
    return jaccard_join.find_near_duplicates(read_documents(spark, data_dir))


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds ``TOKEN_LIMIT``."""
    tokenizer_path = resolve_tokenizer_path(BYTE_VOCABULARY)
    counts = token_counts.count_tokens(read_documents(spark, data_dir), tokenizer_path)
    return counts.withColumn("over_limit", col("n_tokens") > TOKEN_LIMIT)


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. A quarter of the documents is held out of training."""
    documents = read_documents(spark, data_dir)
    predictions = language.identify_languages(
        documents, build_language_model(documents)
    )
    return predictions.select("doc_id", _language_is_held_out(), "lang_pred", "score")


def build_language_model(documents: DataFrame) -> language.LanguageModel:
    """Train a language classifier on the ``lang`` column, excluding the holdout set."""
    return language.train_language_model(documents.filter(~_language_is_held_out()))


def build_toxicity_model(spark: SparkSession, data_dir: str) -> toxicity.ToxicityModel:
    """Train a toxicity model on the labels in ``data_dir``, excluding the holdout set."""
    labels = spark.read.parquet(f"{data_dir}/labels.parquet").filter(
        ~_toxicity_is_held_out()
    )
    return toxicity.train_toxicity_model(read_documents(spark, data_dir), labels)


def build_training_sequences(documents: DataFrame) -> DataFrame:
    """Pack the documents into sequences of token ids."""
    tokenizer_path = resolve_tokenizer_path(WORD_VOCABULARY)
    return packing.pack_documents(
        documents, tokenizer_path, PACKING_END_ID, SEQUENCE_TOKENS
    )


def piece_layout(sequences: DataFrame) -> DataFrame:
    """Unpack the sequences into one row per piece, with its position, ids and their checksum."""
    checksum = crc32("ids").alias("ids_crc32")
    columns = [
        "doc_id",
        "piece",
        "start",
        "length",
        checksum,
        "sequence_id",
        "offset",
        "ids",
    ]
    return packing.unpack_pieces(sequences).select(*columns)


def _toxicity_is_held_out() -> Column:
    return _is_in_fold(1, folds=3)


def _language_is_held_out() -> Column:
    return _is_in_fold(2, folds=4)


def _is_in_fold(fold: int, folds: int) -> Column:
    assigned_fold = crc32(col("doc_id").cast("string")) % folds
    return assigned_fold.eqNullSafe(fold).alias("held_out")
