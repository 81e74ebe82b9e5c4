"""Store a corpus as a single stream of token ids in compressed bit or byte planes.

The stream is split into *chunks* of a fixed number of ids. A chunk is transposed so that each plane
holds the same byte (or bit) of all its ids, and each plane is a separate zstandard frame.
High-order planes compress very well, and leading all-zero planes are omitted.

Parquet is the container format, so the files can be stored anywhere Spark can write and a failed
task leaves no partial output:

``segments/``
    Each row holds whole, consecutive documents and can be read independently: ``planes`` contains
    the frames of its chunks, of which only the last may be short, and ``chunks`` is their index.
    ``doc_ids`` and ``lengths`` define the document boundaries.
``shards/``
    A *shard* is the output of one task. This table records each shard's offset in the stream, and
    a segment's ``start_in_shard`` is relative to that offset.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, spark_partition_id, xxhash64
from pyspark.sql.pandas.types import from_arrow_schema

from floorstream.llm.arrays import from_byte_buffers, lengths_to_offsets
from floorstream.llm.texts import WorkerSingleton, iter_blocks, select_ids_and_texts
from floorstream.llm.tokenizing import ID_TYPE, CachingEncoder, read_tokenizer_json
from floorstream.storage.scratch import SMALL_ROW_GROUPS, write_table

_CHUNK_TYPE = pa.struct(
    {
        "n_ids": pa.int32(),
        "plane_bits": pa.int8(),
        "offset": pa.int64(),
        "plane_sizes": pa.list_(pa.int32()),
    }
)
_SEGMENT_SCHEMA = pa.schema(
    {
        "shard": pa.int32(),
        "start_in_shard": pa.int64(),
        "end_in_shard": pa.int64(),
        "doc_ids": pa.list_(pa.int64()),
        "lengths": pa.list_(pa.int64()),
        "chunks": pa.list_(_CHUNK_TYPE),
        "planes": pa.binary(),
    }
)
_SHARD_SCHEMA = "shard int, shard_start bigint, n_ids bigint"


def write_token_files(
    documents: DataFrame,
    folder: str,
    tokenizer_path: str,
    eos_id: int,
    ids_per_chunk: int = 65_536,
    plane_bits: int = 8,
) -> None:
    """Write each document's tokens, followed by ``eos_id``, to a new folder in ``doc_id`` order.

    ``plane_bits`` is 8 for byte planes or 1 for bit planes. Null or empty text produces only
    ``eos_id``, and long text spans as many chunks as needed. Null ``doc_id`` values sort first;
    rows that share a ``doc_id`` are all written, ordered by a hash of their text. Other columns are
    ignored, and empty input produces an empty stream.
    """
    if plane_bits not in (1, 8):
        raise ValueError("A plane is 1 or 8 bits wide.")
    encoder = WorkerSingleton(
        documents.sparkSession, CachingEncoder, read_tokenizer_json(tokenizer_path)
    )

    def encode_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        offset_in_shard = 0
        for block in iter_blocks(batches):
            ids, offsets = encoder.get().encode(block["text"], eos_id)
            chunks, planes = compress_chunks(ids, ids_per_chunk, plane_bits)
            segment = {
                "shard": TaskContext.get().partitionId(),
                "start_in_shard": offset_in_shard,
                "end_in_shard": offset_in_shard + len(ids),
                "doc_ids": block["doc_id"].to_pylist(),
                "lengths": np.diff(offsets),
                "chunks": chunks,
                "planes": planes,
            }
            offset_in_shard += len(ids)
            yield pa.RecordBatch.from_pylist([segment], _SEGMENT_SCHEMA)

    # Salt with the source partition id so that heavily duplicated rows can span several shards.
    texts = select_ids_and_texts(documents, spark_partition_id().alias("origin"))
    sort_keys = ["doc_id", xxhash64("text"), "origin"]
    sorted_texts = texts.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
    encoded = sorted_texts.mapInArrow(encode_shard, from_arrow_schema(_SEGMENT_SCHEMA))
    segments = write_table(
        encoded, f"{folder}/segments", compression="none", **SMALL_ROW_GROUPS
    )
    shards = segments.groupBy("shard").agg(F.max("end_in_shard").alias("n_ids"))
    shard_start = F.sum("n_ids").over(Window.orderBy("shard")) - col("n_ids")
    shards.withColumn("shard_start", shard_start).write.parquet(f"{folder}/shards")


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read each document's ``doc_id``, ``start`` offset in the stream, ``n_tokens`` and ``ids``."""

    def decode_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for segment in _iter_rows(batches):
            ids = decompress_chunks(segment["chunks"], segment["planes"])
            offsets = lengths_to_offsets(segment["lengths"])
            columns = {
                "doc_id": pa.array(segment["doc_ids"], pa.int64()),
                "start": segment["start"] + offsets[:-1],
                "n_tokens": np.diff(offsets),
                "ids": from_byte_buffers(ids, offsets * ID_TYPE.itemsize, pa.binary()),
            }
            yield pa.record_batch(columns)

    schema = "doc_id bigint, start bigint, n_tokens bigint, ids binary"
    return _read_segments(spark, folder).mapInArrow(decode_documents, schema)


def read_token_range(
    spark: SparkSession, folder: str, start: int, stop: int
) -> DataFrame:
    """Read the stream range ``[start, stop)`` as rows of ``start`` and ``ids``.

    Only shards that overlap the range are read, and only overlapping chunks are decompressed.
    """

    def decode_range(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for segment in _iter_rows(batches):
            chunk_start = segment["start"]
            for chunk in segment["chunks"]:
                low = max(start, chunk_start)
                high = min(stop, chunk_start + chunk["n_ids"])
                if low < high:
                    ids = decompress_chunks([chunk], segment["planes"])[
                        low - chunk_start : high - chunk_start
                    ]
                    yield pa.record_batch({"start": [low], "ids": [ids.tobytes()]})
                chunk_start += chunk["n_ids"]

    shard_start = col("shard_start")
    overlapping_shards = _read_shards(spark, folder).where(
        (shard_start < stop) & (shard_start + col("n_ids") > start)
    )
    first_shard, last_shard = overlapping_shards.agg(
        F.min("shard"), F.max("shard")
    ).first()
    segments = _read_segments(spark, folder).where(
        col("shard").between(first_shard, last_shard)
    )
    overlapping_segments = segments.where(
        (col("start") < stop) & (shard_start + col("end_in_shard") > start)
    )
    return overlapping_segments.mapInArrow(decode_range, "start bigint, ids binary")


def compress_chunks(
    ids: np.ndarray, ids_per_chunk: int, plane_bits: int
) -> tuple[list[dict], bytes]:
    """Compress token ids in chunks, returning the chunk index and the compressed planes."""
    compressor = zstandard.ZstdCompressor()
    chunks = []
    compressed = bytearray()
    for start in range(0, len(ids), ids_per_chunk):
        chunk = ids[start : start + ids_per_chunk]
        frames = [
            compressor.compress(plane) for plane in _split_planes(chunk, plane_bits)
        ]
        entry = {
            "n_ids": len(chunk),
            "plane_bits": plane_bits,
            "offset": len(compressed),
        }
        chunks.append({**entry, "plane_sizes": [len(frame) for frame in frames]})
        compressed += b"".join(frames)
    return chunks, bytes(compressed)


def decompress_chunks(chunks: list[dict], compressed: bytes) -> np.ndarray:
    """Decompress and concatenate the token ids for the given chunk index entries."""
    decompressor = zstandard.ZstdDecompressor()
    decoded_chunks = []
    for chunk in chunks:
        ids = np.zeros(chunk["n_ids"], ID_TYPE)
        offset = chunk["offset"]
        for plane_index, size in enumerate(chunk["plane_sizes"]):
            plane = np.frombuffer(
                decompressor.decompress(compressed[offset : offset + size]), np.uint8
            )
            if chunk["plane_bits"] == 1:
                plane = np.unpackbits(plane, count=len(ids))
            ids |= plane.astype(ID_TYPE) << plane_index * chunk["plane_bits"]
            offset += size
        decoded_chunks.append(ids)
    return np.concatenate(decoded_chunks)


def _split_planes(ids: np.ndarray, plane_bits: int) -> Iterator[np.ndarray]:
    """Yield planes from the least significant up to the highest non-zero one."""
    for shift in range(0, int(ids.max()).bit_length(), plane_bits):
        plane = (ids >> shift).astype(np.uint8)
        yield np.packbits(plane & 1) if plane_bits == 1 else plane


def _read_shards(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(_SHARD_SCHEMA).parquet(f"{folder}/shards")


def _read_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Read the segments and add their ``start`` offset in the stream.

    The shard table is safe to broadcast because it has only one row per write task.
    """
    segments = spark.read.schema(from_arrow_schema(_SEGMENT_SCHEMA)).parquet(
        f"{folder}/segments"
    )
    joined = segments.join(broadcast(_read_shards(spark, folder)), "shard")
    return joined.withColumn("start", col("shard_start") + col("start_in_shard"))


def _iter_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for row_index in range(len(batch)):
            yield from batch.slice(row_index, 1).to_pylist()
