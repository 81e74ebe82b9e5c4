"""Pack tokenized documents into training sequences with bounded-space online best-fit bin packing.

Each task keeps a fixed number of sequences open. A piece goes into the open sequence where it leaves
the least free space. If it fits in none, a new sequence is opened and the fullest is closed to stay
within the limit. Texts are read, encoded and packed in one pass, with no shuffle and constant memory.
"""

from collections import defaultdict
from collections.abc import Iterable, Iterator
from itertools import batched
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, inline, substring
from pyspark.sql.pandas.types import from_arrow_schema

from floorstream.llm.texts import WorkerSingleton, iter_blocks, select_ids_and_texts
from floorstream.llm.tokenizing import ID_TYPE, CachingEncoder, read_tokenizer_json

_PACKED_PIECE_TYPE = pa.struct(
    {
        "doc_id": pa.int64(),
        "piece": pa.int32(),
        "start": pa.int64(),
        "length": pa.int64(),
        "offset": pa.int64(),
    }
)
_SEQUENCE_SCHEMA = pa.schema(
    {
        "sequence_id": pa.int64(),
        "pieces": pa.list_(_PACKED_PIECE_TYPE),
        "ids": pa.binary(),
    }
)
_IDS_PER_BATCH = 1 << 20


class Piece(NamedTuple):
    """A slice of ``length`` token ids from a document, beginning at token index ``start``."""

    doc_id: int | None
    piece: int
    start: int
    length: int
    ids: bytes


def pack_documents(
    documents: DataFrame,
    tokenizer_path: str,
    eos_id: int,
    capacity: int = 4096,
    open_sequences: int = 1024,
) -> DataFrame:
    """Pack documents into sequences of at most ``capacity`` tokens.

    Returns one row per sequence with ``sequence_id``, ``pieces`` and ``ids``. ``eos_id`` is appended
    to each document, so a null or empty text is one token. Only documents that exceed the capacity
    are split, into full pieces and a remainder. Each entry in ``pieces`` has its ``doc_id``,
    ``piece`` index, ``start`` in the document, ``length`` and ``offset`` in the sequence. Every row
    is packed, even with a null or duplicate id; pieces of equal length keep their order. Other
    columns are ignored, and empty input produces empty output.

    The result depends on the input's partitioning and order. Read the input from files so that a
    retried task produces the same sequences.
    """
    encoder = WorkerSingleton(
        documents.sparkSession, CachingEncoder, read_tokenizer_json(tokenizer_path)
    )

    def iter_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[Piece]:
        for block in iter_blocks(batches):
            ids, offsets = encoder.get().encode(block["text"], eos_id)
            pieces = _split_into_pieces(
                block["doc_id"].to_pylist(), np.split(ids, offsets[1:-1]), capacity
            )
            # Sort each block's pieces longest first (best-fit decreasing) to reduce wasted space.
            yield from sorted(pieces, key=lambda piece: -piece.length)

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        closed_bins = pack_best_fit(iter_pieces(batches), capacity, open_sequences)
        sequences = enumerate(closed_bins, TaskContext.get().partitionId() << 32)
        for batch in batched(sequences, max(1, _IDS_PER_BATCH // capacity)):
            yield pa.RecordBatch.from_pylist(
                [_build_sequence(*entry) for entry in batch], _SEQUENCE_SCHEMA
            )

    return select_ids_and_texts(documents).mapInArrow(
        pack_partition, from_arrow_schema(_SEQUENCE_SCHEMA)
    )


def unpack_pieces(sequences: DataFrame) -> DataFrame:
    """Return one row per piece with its ``sequence_id``, its fields and its slice of ``ids``."""
    itemsize = ID_TYPE.itemsize
    token_ids = substring("ids", col("offset") * itemsize + 1, col("length") * itemsize)
    return sequences.select("sequence_id", inline("pieces"), "ids").withColumn(
        "ids", token_ids
    )


def pack_best_fit(
    pieces: Iterable[Piece], capacity: int, max_open: int
) -> Iterator[list[Piece]]:
    """Pack pieces into bins using best-fit, yielding each bin as it is closed."""
    bins = _OpenBins()
    for piece in pieces:
        free_space, contents = bins.take_tightest(piece.length) or (capacity, [])
        contents.append(piece)
        bins.put(free_space - piece.length, contents)
        if free_space == piece.length or bins.count > max_open:
            yield bins.take_tightest(0)[1]
    while bins.count:
        yield bins.take_tightest(0)[1]


class _OpenBins:
    """Open bins indexed by free space. Bit ``r`` of ``_rooms`` is set if any bin has ``r`` free."""

    def __init__(self):
        self.count = 0
        self._rooms = 0
        self._bins = defaultdict(list)

    def put(self, free_space: int, contents: list[Piece]) -> None:
        self._bins[free_space].append(contents)
        self._rooms |= 1 << free_space
        self.count += 1

    def take_tightest(self, required_space: int) -> tuple[int, list[Piece]] | None:
        """Pop the fullest bin with enough space as ``(free_space, contents)``, or return None."""
        fit_mask = self._rooms >> required_space
        if not fit_mask:
            return None
        free_space = required_space + (fit_mask & -fit_mask).bit_length() - 1
        if len(self._bins[free_space]) == 1:
            self._rooms ^= 1 << free_space
        self.count -= 1
        return free_space, self._bins[free_space].pop()


def _split_into_pieces(
    doc_ids: list[int | None], documents: list[np.ndarray], capacity: int
) -> Iterator[Piece]:
    for doc_id, ids in zip(doc_ids, documents):
        for piece_index, start in enumerate(range(0, len(ids), capacity)):
            token_ids = ids[start : start + capacity]
            yield Piece(doc_id, piece_index, start, len(token_ids), token_ids.tobytes())


def _build_sequence(sequence_id: int, pieces: list[Piece]) -> dict:
    packed_pieces, offset = [], 0
    for piece in pieces:
        packed_pieces.append(
            (piece.doc_id, piece.piece, piece.start, piece.length, offset)
        )
        offset += piece.length
    ids = b"".join(piece.ids for piece in pieces)
    return {"sequence_id": sequence_id, "pieces": packed_pieces, "ids": ids}
