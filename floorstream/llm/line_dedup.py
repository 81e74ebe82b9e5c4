"""Remove passages of several lines that a corpus repeats, by overlapping chunks of lines.

A chunk starts at every line that isn't blank, and is as long as the shortest passage. So a passage
is cut alike wherever it stands, and its chunks cover it from its first line to its last. Chunks are
compared by their hashes, and where those repeat, by their bytes. Only built-in functions are used.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_except,
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    flatten,
    inline,
    lit,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from floorstream.llm.texts import select_ids_and_texts


def remove_repeated_chunks(
    documents: DataFrame, *, min_lines: int = 2, keep_first: bool = True
) -> DataFrame:
    """Each document's ``doc_id``, cleaned ``text``, ``n_lines`` and ``removed_lines``.

    Lines end at line feeds. A passage is ``min_lines`` or more lines in a row that aren't blank,
    with any blank ones between them. It is removed whole if the same bytes stand as lines anywhere
    else, in any document. With ``keep_first``, only earlier places count, by id (null first), then
    text hash, then position, so the first occurrence of every line stays.

    A null or empty text gives '' and has one line; a long one is cleaned whole. Rows equal in id
    and text are one document, and each gets its result. Other columns are ignored, and no rows
    give no rows.
    """
    identity = struct("doc_id", xxhash64("text").alias("text_hash"))
    texts = select_ids_and_texts(documents).select(identity.alias("document"), "text")
    place = struct("document", "chunk")

    # Most chunks have a hash of their own, and their bytes need no shuffle. Partial aggregation
    # leaves one row per task of even the commonest chunk.
    by_hash = (
        _explode_chunks(texts, min_lines, skipped=array())
        .groupBy("hash")
        .agg(F.min(place).alias("first"), count("*").alias("times"))
    )
    screened = _with_chunk_numbers(texts, by_hash.filter(col("times") == 1), "unique")
    by_bytes = (
        _explode_chunks(screened, min_lines, skipped=col("unique"))
        .groupBy("hash", "content")
        .agg(F.min(place).alias("first"), F.max(place).alias("last"))
    )
    staying = by_bytes.filter(lit(keep_first) | (col("first") == col("last")))

    def kept_lines(lines: Column) -> Column:
        repeats = _chunk_spans(lines, min_lines, skipped=concat("unique", "staying"))
        removed = flatten(
            transform(repeats, lambda span: sequence(span.first, span.last))
        )
        kept = array_except(_array_indices(lines), removed)
        return transform(sort_array(kept), lambda number: lines[number])

    cleaned = _with_chunk_numbers(screened, staying, "staying").select(
        "document.doc_id",
        _bind_once(split("text", "\n"), kept_lines).alias("kept"),
        size(split("text", "\n")).cast("bigint").alias("n_lines"),
    )
    return cleaned.select(
        "doc_id",
        array_join("kept", "\n").alias("text"),
        "n_lines",
        (col("n_lines") - size("kept")).alias("removed_lines"),
    )


def _explode_chunks(texts: DataFrame, min_lines: int, skipped: Column) -> DataFrame:
    """One row per chunk: its ``document``, its number ``chunk``, ``content`` and ``hash``."""

    def chunks_of(lines: Column) -> Column:
        def cut(span: Column) -> Column:
            own = F.slice(lines, span.first + 1, span.last - span.first + 1)
            return struct(
                span.chunk.alias("chunk"), array_join(own, "\n").alias("content")
            )

        return transform(_chunk_spans(lines, min_lines, skipped), cut)

    chunks = texts.select(
        "document", inline(_bind_once(split("text", "\n"), chunks_of))
    )
    return chunks.withColumn("hash", _chunk_hash(col("content")))


def _chunk_spans(lines: Column, min_lines: int, skipped: Column) -> Column:
    """Each ``chunk`` whose number isn't skipped, with the places of its first and last line."""

    def between(filled: Column) -> Column:
        def span(chunk: Column) -> Column:
            first = filled[chunk]
            last = filled[chunk + min_lines - 1]
            return struct(
                chunk.alias("chunk"), first.alias("first"), last.alias("last")
            )

        chunks = _array_indices(F.slice(filled, min_lines, size(filled)))
        return transform(array_except(chunks, skipped), span)

    places = transform(lines, lambda line, place: when(line.rlike(r"\S"), place))
    return _bind_once(array_compact(places), between)


def _with_chunk_numbers(texts: DataFrame, chunks: DataFrame, name: str) -> DataFrame:
    """Add to each text the numbers of those chunks that occur ``first`` in it."""
    numbers = chunks.groupBy("first.document").agg(
        collect_list("first.chunk").alias(name)
    )
    # A hash join spares the texts a sort.
    joined = texts.join(numbers.hint("shuffle_hash"), "document", "left")
    return joined.withColumn(name, coalesce(name, array()))


def _chunk_hash(content: Column) -> Column:
    return xxhash64(content)


def _array_indices(values: Column) -> Column:
    return transform(values, lambda _, position: position)


def _bind_once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with the value computed once and not for every element of an array."""
    return transform(array(value), use)[0]
