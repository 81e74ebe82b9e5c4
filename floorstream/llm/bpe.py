"""Byte-pair encoding (BPE) on contiguous rank arrays, and the matching decoder.

Each word is an array of symbols, plus an array of merge ranks for adjacent pairs. Each step scans
for the lowest rank, merges that pair and recomputes the two neighbouring ranks, until no mergeable
pair remains. Steps are vectorized across words with the same symbol count, one word per matrix
row. Scanning is quadratic, so the rare very long word falls back to a heap.

Vocabularies use the tokenizers library's file format. Its normalizer and pre-tokenizer split text
into words, because results depend on its Unicode tables; its model and decoder are not used.
"""

import heapq
import json
import re
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import coalesce, lit

from floorstream.functions import ColumnOrName
from floorstream.llm.arrays import (
    to_byte_buffers,
    from_byte_buffers,
    lengths_to_offsets,
)
from floorstream.llm.texts import WorkerSingleton, apply_blockwise, sanitize_text
from floorstream.llm.tokenizing import (
    ID_TYPE,
    CachingEncoder,
    has_plain_added_tokens,
    read_tokenizer_json,
    split_ids,
)

MAX_SHORT_WORD = 128
_UNSUPPORTED_OPTIONS = (
    "dropout",
    "unk_token",
    "continuing_subword_prefix",
    "byte_fallback",
    "ignore_merges",
)


class BytePairCodec:
    """Column functions for BPE encoding and decoding that match the tokenizers library.

    Each value is processed independently, so duplicate rows, extra columns and empty DataFrames
    need no special handling. Text is never truncated.
    """

    def __init__(self, spark: SparkSession, tokenizer_path: str):
        tokenizer_json = read_tokenizer_json(tokenizer_path)
        _validate_settings(json.loads(tokenizer_json))
        self._encoder = WorkerSingleton(spark, RankArrayEncoder, tokenizer_json)
        self._decoder = WorkerSingleton(spark, Decoder, tokenizer_json)

    def encode(self, text: ColumnOrName) -> Column:
        """Encode text as token ids without adding special tokens. Null or empty text has no ids."""

        def encode_block(texts: pa.Array) -> pa.Array:
            ids, offsets = self._encoder.get().encode(texts)
            return from_byte_buffers(ids, offsets * ID_TYPE.itemsize, pa.binary())

        return apply_blockwise(encode_block, sanitize_text(text), "binary")

    def decode(self, ids: ColumnOrName) -> Column:
        """Decode ids to text, keeping special tokens and skipping unknown ids. Null becomes ''."""
        non_null_ids = coalesce(ids, lit(b""))
        return apply_blockwise(
            lambda block: self._decoder.get().decode(block), non_null_ids, "string"
        )


class MergeTable:
    """Lookup table from each mergeable pair of token ids to its rank and merged id."""

    def __init__(self, vocabulary: dict[str, int], merges: list[list[str] | str]):
        pairs = [
            merge.split(" ") if isinstance(merge, str) else merge for merge in merges
        ]
        self._ranks = {
            vocabulary[a] << 32 | vocabulary[b]: rank
            for rank, (a, b) in enumerate(pairs)
        }
        self._merged = np.array([vocabulary[a + b] for a, b in pairs], np.int64)
        self._no_rank = len(pairs)
        pair_ranks = [
            *sorted(self._ranks.items()),
            (np.iinfo(np.int64).max, self._no_rank),
        ]
        self._sorted_pairs, self._sorted_ranks = np.array(pair_ranks).T.copy()

    def apply(
        self, symbols: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Merge the symbols of each word, returning the token ids and updated word offsets."""
        starts, lengths = offsets[:-1], np.diff(offsets)
        tokens = np.full(len(symbols), -1)
        is_long = lengths > MAX_SHORT_WORD
        for start, length in zip(starts[is_long], lengths[is_long]):
            tokens[start : start + length] = self._by_heap(
                symbols[start : start + length].tolist()
            )
        self._by_scanning(symbols, starts[~is_long], lengths[~is_long], tokens)
        return _drop_negative_values(tokens, offsets)

    def _by_scanning(
        self,
        symbols: np.ndarray,
        starts: np.ndarray,
        lengths: np.ndarray,
        tokens: np.ndarray,
    ) -> None:
        """Merge words in batches of equal length, writing to ``tokens`` at each word's offset.

        After each merge, a word moves to the batch that is one symbol shorter.
        """
        batches_by_width = defaultdict(list)
        for width in np.flatnonzero(np.bincount(lengths)):
            word_starts = starts[lengths == width]
            ids = symbols[word_starts[:, None] + np.arange(width)]
            batches_by_width[width].append(
                (word_starts, ids, self._rank(ids[:, :-1], ids[:, 1:]))
            )
        for width in range(lengths.max(initial=0), 0, -1):
            if width not in batches_by_width:
                continue
            word_starts, ids, ranks = map(
                np.concatenate, zip(*batches_by_width.pop(width))
            )
            can_merge = ranks.min(axis=1, initial=self._no_rank) < self._no_rank
            tokens[word_starts[~can_merge, None] + np.arange(width)] = ids[~can_merge]
            if can_merge.any():
                merged = self._delete_lowest_boundary(ids[can_merge], ranks[can_merge])
                batches_by_width[width - 1].append((word_starts[can_merge], *merged))

    def _delete_lowest_boundary(
        self, ids: np.ndarray, ranks: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        rows = np.arange(len(ids))
        merge_pos = ranks.argmin(axis=1)
        ids = _delete_per_row(ids, merge_pos)
        ids[rows, merge_pos] = self._merged[ranks[rows, merge_pos]]
        ranks = _delete_per_row(ranks, merge_pos)
        for adjacent_pos in (merge_pos - 1, merge_pos):
            in_bounds = (adjacent_pos >= 0) & (adjacent_pos < ranks.shape[1])
            row = rows[in_bounds]
            boundary = adjacent_pos[in_bounds]
            ranks[row, boundary] = self._rank(
                ids[row, boundary], ids[row, boundary + 1]
            )
        return ids, ranks

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        pairs = left << 32 | right
        pos = np.searchsorted(self._sorted_pairs, pairs)
        return np.where(
            self._sorted_pairs[pos] == pairs, self._sorted_ranks[pos], self._no_rank
        )

    def _by_heap(self, ids: list[int]) -> list[int]:
        """Merge one word, returning each token at its first symbol's index and -1 elsewhere."""
        # A single unmergeable sentinel marks both ends of the word.
        ids.append(-1)
        next_pos = list(range(1, len(ids) + 1))
        prev_pos = list(range(-1, len(ids)))

        def get_pair_rank(pos: int) -> int | None:
            return self._ranks.get(ids[pos] << 32 | ids[next_pos[pos] % len(ids)])

        heap = [
            (rank, pos)
            for pos in range(len(ids))
            if (rank := get_pair_rank(pos)) is not None
        ]
        heapq.heapify(heap)
        while heap:
            rank, pos = heapq.heappop(heap)
            if get_pair_rank(pos) != rank:
                continue
            ids[pos], ids[next_pos[pos]] = int(self._merged[rank]), -1
            next_pos[pos] = next_pos[next_pos[pos]]
            prev_pos[next_pos[pos]] = pos
            for adjacent_pos in (prev_pos[pos], pos):
                if (rank := get_pair_rank(adjacent_pos)) is not None:
                    heapq.heappush(heap, (rank, adjacent_pos))
        return ids[:-1]


class RankArrayEncoder(CachingEncoder):
    """Caching encoder that handles cache misses with a :class:`MergeTable`."""

    def __init__(self, tokenizer_json: str):
        super().__init__(tokenizer_json)
        settings = json.loads(tokenizer_json)
        self._vocabulary = settings["model"]["vocab"]
        self._word_end = settings["model"]["end_of_word_suffix"] or ""
        self._merges = MergeTable(self._vocabulary, settings["model"]["merges"])
        self._added = {
            token["content"]: token["id"] for token in settings["added_tokens"]
        }
        longest_first = map(re.escape, sorted(self._added, key=len, reverse=True))
        self._added_pattern = re.compile(f"({'|'.join(longest_first) or '(?!)'})")

    def encode_new(self, pieces: list[str]) -> list[bytes]:
        words = []
        added_token_ids = {}
        piece_offsets = [0]
        for piece in pieces:
            for segment in self._added_pattern.split(piece):
                if segment in self._added:
                    # Use a single-symbol word as a placeholder for the added token.
                    added_token_ids[len(words)] = self._added[segment]
                    words.append(" ")
                else:
                    words += self._words(segment)
            piece_offsets.append(len(words))
        symbols, offsets = self._symbols(words)
        symbols[offsets[list(added_token_ids)]] = list(added_token_ids.values())
        ids, offsets = self._merges.apply(*_drop_negative_values(symbols, offsets))
        return split_ids(ids, offsets[piece_offsets])

    def _words(self, text: str) -> list[str]:
        if normalizer := self.tokenizer.normalizer:
            text = normalizer.normalize_str(text)
        return [word for word, _ in self.tokenizer.pre_tokenizer.pre_tokenize_str(text)]

    def _symbols(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return the id of each character (-1 if out of vocabulary) and the word offsets."""
        offsets = lengths_to_offsets([len(word) for word in words])
        code_points = np.frombuffer("".join(words).encode("utf-32-le"), "<u4")
        char_ids, word_end_ids = np.full((2, code_points.max(initial=0) + 1), -1)
        for code_point in np.flatnonzero(np.bincount(code_points)):
            char_ids[code_point] = self._vocabulary.get(chr(code_point), -1)
            word_end_ids[code_point] = self._vocabulary.get(
                chr(code_point) + self._word_end, -1
            )
        symbols = char_ids[code_points]
        symbols[offsets[1:] - 1] = word_end_ids[code_points[offsets[1:] - 1]]
        return symbols, offsets


class Decoder:
    """Concatenates byte-level tokens, or joins tokens with spaces if no decoder is configured."""

    def __init__(self, tokenizer_json: str):
        settings = json.loads(tokenizer_json)
        id_to_token = {
            token_id: token for token, token_id in settings["model"]["vocab"].items()
        }
        id_to_token |= {
            token["id"]: token["content"] for token in settings["added_tokens"]
        }
        alphabet = _byte_alphabet() if settings["decoder"] else {}
        # The last entry is a null sentinel for all ids beyond the vocabulary.
        token_bytes = [None] * (max(id_to_token) + 2)
        for token_id, token in id_to_token.items():
            is_byte_level = all(character in alphabet for character in token)
            token_bytes[token_id] = (
                bytes(map(alphabet.get, token)) if is_byte_level else token.encode()
            )
        self._spellings = pa.array(token_bytes, pa.binary())
        self._separator = b"" if settings["decoder"] else b" "

    def decode(self, values: pa.Array) -> pa.Array:
        """Decode each binary value of packed token ids to a string."""
        data, offsets = to_byte_buffers(values)
        offsets = offsets // ID_TYPE.itemsize
        tokens = self._spellings.take(
            np.minimum(data.view(ID_TYPE), len(self._spellings) - 1)
        )
        if tokens.null_count:
            is_known = tokens.is_valid().to_numpy(zero_copy_only=False)
            tokens = tokens.drop_null()
            offsets = lengths_to_offsets(is_known)[offsets]
        texts = pc.binary_join(
            pa.ListArray.from_arrays(offsets, tokens), self._separator
        )
        return pa.array(
            [text.decode(errors="replace") for text in texts.to_pylist()], pa.string()
        )


def _validate_settings(settings: dict) -> None:
    model = settings["model"]
    decoder = settings["decoder"]
    if model["type"] != "BPE" or any(
        model.get(option) for option in _UNSUPPORTED_OPTIONS
    ):
        raise ValueError(
            f"The model must be BPE without any of: {', '.join(_UNSUPPORTED_OPTIONS)}."
        )
    if not settings["pre_tokenizer"] or not has_plain_added_tokens(settings):
        raise ValueError(
            "The tokenizer needs a pre-tokenizer, and added tokens without options."
        )
    if decoder and decoder["type"] != "ByteLevel":
        raise ValueError(f"The {decoder['type']} decoder is not supported.")


def _byte_alphabet() -> dict[str, int]:
    """Map visible Latin-1 characters to their own bytes, and U+0100 onwards to the other bytes."""
    visible = [
        byte for byte in range(256) if chr(byte).isprintable() and chr(byte) != " "
    ]
    remapped = [byte for byte in range(256) if byte not in visible]
    return {
        chr(code_point): byte
        for code_point, byte in [*zip(visible, visible), *enumerate(remapped, 256)]
    }


def _drop_negative_values(
    values: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    return values[values >= 0], lengths_to_offsets(values >= 0)[offsets]


def _delete_per_row(matrix: np.ndarray, column_indices: np.ndarray) -> np.ndarray:
    """Remove one element from each row, at that row's index in ``column_indices``."""
    num_rows, width = matrix.shape
    return matrix[np.arange(width) != column_indices[:, None]].reshape(
        num_rows, width - 1
    )
