"""Filter, deduplicate and pack a raw corpus into training sequences.

Each stage takes a session, the previous stage's output documents, and the input table directory.
All but the last return a subset of their input rows unchanged, so extra columns of any name pass
through, and null ids, languages or sources are tolerated. Texts are never truncated, and empty
input produces empty output.
"""

import argparse
from contextlib import ExitStack

from pyspark.sql import DataFrame, SparkSession

from floorstream.llm import exact_dedup, jaccard_join, language, queries, toxicity
from floorstream.llm.texts import use_small_batches
from floorstream.session import session_builder
from floorstream.storage.scratch import (
    SMALL_ROW_GROUPS,
    Workspace,
    new_scratch_path,
    write_table,
)


def filter_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents identified as one of the languages present in the ``lang`` column.

    Drops null and empty texts, texts without letters, and texts that score poorly even for their
    most likely language, such as gibberish. Duplicate rows are all kept or all dropped.
    """
    use_small_batches(spark)
    model = queries.build_language_model(docs)
    return language.keep_languages(docs, model, max_misfit=language.MAX_MISFIT)


def filter_toxicity(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a model trained on the labels in ``sf_dir``.

    Null and empty texts are kept. Duplicate rows are all kept or all dropped.
    """
    return toxicity.drop_toxic(docs, queries.build_toxicity_model(spark, sf_dir))


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate texts that differ only in whitespace, keeping the longest, then the smallest id.

    Null, empty and blank texts count as duplicates of each other, as do identical rows.
    """
    return exact_dedup.drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest id in each cluster linked by 75% Jaccard similarity of five-word shingles.

    Texts without words are kept, and identical rows are reduced to one.
    """
    return jaccard_join.drop_near_duplicates(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document piece, with its ids and position in a 4,096-token sequence.

    Every row is packed; a null or empty text yields only the end token.
    """
    return queries.piece_layout(queries.build_training_sequences(docs))


STAGES = [
    ("language_id", filter_languages),
    ("toxicity", filter_toxicity),
    ("exact_dedup", remove_exact_copies),
    ("near_dedup", remove_near_copies),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, staging Parquet tables in scratch storage.

    Each intermediate table is deleted once the next is written, so at most two exist at a time.
    The result is written to ``output_dir``, which must not exist, or by default to scratch storage.
    """
    *cleaning_stages, (_, last_stage) = STAGES
    docs = queries.read_documents(spark, sf_dir)
    output_dir = output_dir or new_scratch_path(spark, "packed")
    with ExitStack() as stack:
        for _, stage in cleaning_stages:
            with stack.pop_all():
                workspace = stack.enter_context(Workspace(spark, "corpus"))
                docs = workspace.table(stage(spark, docs, sf_dir))
        return write_table(
            last_stage(spark, docs, sf_dir), output_dir, **SMALL_ROW_GROUPS
        )


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data", help="the folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="a new folder for the packed pieces")
    arguments = parser.parse_args()
    run(
        session_builder("corpus pipeline").getOrCreate(),
        arguments.data,
        arguments.output,
    )
