"""Tokenize a block of texts into 64-bit word hashes."""

import unicodedata
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from floorstream.llm.arrays import (
    to_byte_buffers,
    mix64,
    lengths_to_offsets,
    concat_ranges,
    batch_slices,
)

ASCII_WHITE_SPACE = b" \t\n\v\f\r"
# Number of symbols per hashing batch, sized to fit in the CPU cache.
_WINDOW_SIZE = 32_768


class Words(NamedTuple):
    """Word hashes and spans. The slice ``offsets[i]:offsets[i + 1]`` belongs to text ``i``."""

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray


def terms(texts: pa.Array) -> Words:
    """Tokenize into lowercase runs of letters, marks and digits, with spans in code points."""
    return _hash_symbol_runs(*lowercase_code_points(texts, "LMN"))


def split_on_whitespace(texts: pa.Array) -> Words:
    """Tokenize on ASCII whitespace, lowercasing only A to Z, with spans in bytes."""
    data, offsets = to_byte_buffers(pc.ascii_lower(_pad_with_spaces(texts)))
    symbols = np.arange(1, 257, dtype=np.uint16)
    symbols[list(ASCII_WHITE_SPACE)] = 0
    return _hash_symbol_runs(symbols[data], offsets)


def lowercase_code_points(
    texts: pa.Array, categories: str
) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated lowercase code points of all texts, and the text offsets.

    Characters outside the major Unicode ``categories`` map to 0. Each text is padded with a 0 on
    both sides.
    """
    padded = _pad_with_spaces(texts).to_pylist()
    codes = np.frombuffer("".join(padded).encode("utf-32-le"), "<u4")
    lowercase_map = np.zeros(codes.max() + 1, np.uint32)
    lowercase_map[codes] = 1
    for code in np.flatnonzero(lowercase_map):
        is_allowed = unicodedata.category(chr(code))[0] in categories
        lowercase_map[code] = ord(chr(code).lower()[0]) if is_allowed else 0
    return lowercase_map[codes], lengths_to_offsets([len(text) for text in padded])


def _pad_with_spaces(texts: pa.Array) -> pa.Array:
    return pc.binary_join_element_wise("", texts.cast(pa.string()), "", " ")


def _hash_symbol_runs(symbols: np.ndarray, text_offsets: np.ndarray) -> Words:
    """Hash each run of nonzero symbols by summing the hashes of its (position, symbol) pairs."""
    in_word = symbols != 0
    boundaries = np.flatnonzero(in_word[1:] != in_word[:-1]) + 1
    starts, ends = boundaries[::2], boundaries[1::2]
    hashes = np.empty(len(starts), np.uint64)
    for batch in batch_slices(ends - starts, _WINDOW_SIZE):
        lengths = ends[batch] - starts[batch]
        positions = concat_ranges(starts[batch], ends[batch])
        packed = (positions - np.repeat(starts[batch], lengths)) << 32 | symbols[
            positions
        ]
        hashes[batch] = mix64(
            np.add.reduceat(
                mix64(packed.view(np.uint64)), lengths_to_offsets(lengths)[:-1]
            )
        )
    offsets = np.searchsorted(starts, text_offsets)
    text_starts = np.repeat(text_offsets[:-1] + 1, np.diff(offsets))
    return Words(
        hashes.view(np.int64), starts - text_starts, ends - text_starts, offsets
    )
