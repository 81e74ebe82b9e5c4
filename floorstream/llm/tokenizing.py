"""Encode texts with the tokenizers library, caching the ids of each distinct pre-token.

Tokens never span the pre-tokens (words, numbers, punctuation) into which a tokenizer first splits
a text. Texts are therefore split into *pieces* wherever the surrounding bytes guarantee a
pre-token boundary. A piece is nearly always one pre-token, otherwise a few adjacent ones, and
concatenating the ids of the pieces gives exactly the ids of the full text.
"""

import json
import os
import string
import unicodedata
from itertools import batched, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from floorstream.llm.arrays import to_byte_buffers, from_byte_buffers
from floorstream.llm.words import ASCII_WHITE_SPACE

ID_TYPE = np.dtype("<u4")
CACHED_PIECES = 400_000
MAX_CACHED_CHARACTERS = 32

# Tokenizer pipeline steps known to produce the pre-token boundaries that ``TextSplitter`` expects.
_KNOWN_NORMALIZERS = (
    {"type": "NFC"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
)
_BYTE_LEVEL = {"type": "ByteLevel", "add_prefix_space": False, "trim_offsets": True}
_WORD_SPLIT = {
    "type": "Split",
    "pattern": {"Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"},
    "behavior": "Removed",
    "invert": True,
}
_KEEP_SPACES_PRE_TOKENIZER = {**_BYTE_LEVEL, "use_regex": True}
_DROP_SPACES_PRE_TOKENIZER = {
    "type": "Sequence",
    "pretokenizers": [_WORD_SPLIT, {**_BYTE_LEVEL, "use_regex": False}],
}
# If the tokenizer drops whitespace, this rare sentinel can delimit pieces encoded in one string.
_PIECE_SEPARATOR = " \x01 "
_PIECES_PER_TEXT = 256
# Character classes, ordered so that more bytes start a new pre-token after a higher class.
_SPACE, _VISIBLE, _ALPHANUMERIC = range(3)


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in ``folder``, which defaults to ``TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def read_tokenizer_json(path: str) -> str:
    """Read a tokenizer's JSON text. Callers broadcast it, so executors don't need the file."""
    return Path(path).read_text(encoding="utf-8")


class TextSplitter:
    """Splits text between a visible character and whitespace, and between a word and punctuation.

    Texts are left unsplit if the tokenizer has unrecognized pipeline steps.
    """

    def __init__(self, config: dict):
        # Per byte, the minimum preceding character class for it to start a pre-token; 0 for never.
        self._starts_after = np.zeros(256, np.uint8)
        if _has_known_steps(config):
            self._starts_after[list(ASCII_WHITE_SPACE)] = _VISIBLE
            self._starts_after[list(string.punctuation.encode())] = _ALPHANUMERIC
        self._kinds = _build_char_class_table()
        self._in_added_token = np.zeros((256, 256), bool)
        for token in config["added_tokens"]:
            content = np.frombuffer(token["content"].encode(), np.uint8)
            self._in_added_token[content[:-1], content[1:]] = True

    def cut(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Split the texts, returning a flat array of pieces and each text's offsets into it."""
        data, text_offsets = to_byte_buffers(texts)
        candidates = np.flatnonzero((self._starts_after > 0)[data])
        before_previous, previous, current = (
            data.take(candidates - lag, mode="clip") for lag in (2, 1, 0)
        )
        is_start = self._kinds[before_previous, previous] >= self._starts_after[current]
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[candidates] = is_start & ~self._in_added_token[previous, current]
        is_boundary[text_offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        return from_byte_buffers(data, boundaries, pa.string()), np.searchsorted(
            boundaries, text_offsets
        )


class CachingEncoder:
    """Produces the tokenizers library's ids without added special tokens, truncation or padding."""

    def __init__(self, tokenizer_json: str):
        # Spark already runs one task on every core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        config = json.loads(tokenizer_json)
        self.cutter = TextSplitter(config)
        drops_spaces = (
            _has_known_steps(config)
            and config["pre_tokenizer"] == _DROP_SPACES_PRE_TOKENIZER
        )
        self._divider_ids = (
            self._library_ids([_PIECE_SEPARATOR])[0] if drops_spaces else ()
        )
        self._cache: dict[str, bytes] = {}

    def encode(
        self, texts: pa.Array, eos_id: int | None = None
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return flat token ids and text offsets, appending ``eos_id`` to each text if given."""
        pieces, first_piece_indices = self.cutter.cut(texts)
        data, piece_offsets = to_byte_buffers(self.encode_pieces(pieces))
        ids = data.view(ID_TYPE)
        offsets = piece_offsets[first_piece_indices] // ID_TYPE.itemsize
        if eos_id is None:
            return ids, offsets
        return np.insert(ids, offsets[1:], eos_id), offsets + np.arange(len(offsets))

    def encode_pieces(self, pieces: pa.Array) -> pa.Array:
        """Return each piece's token ids as a binary value, using the cache where possible."""
        dict_array = pieces.dictionary_encode()
        distinct = dict_array.dictionary.to_numpy(zero_copy_only=False)
        ids = np.fromiter(map(self._cache.get, distinct), object, len(distinct))
        is_cache_miss = np.equal(ids, None)
        ids[is_cache_miss] = np.fromiter(
            self.encode_new(distinct[is_cache_miss].tolist()), object
        )
        self._remember(distinct[is_cache_miss], ids[is_cache_miss])
        return pa.array(ids, pa.large_binary()).take(dict_array.indices)

    def encode_new(self, pieces: list[str]) -> list[bytes]:
        """Encode pieces that are not in the cache.

        The library's per-text overhead exceeds the cost of encoding a word, so pieces are joined
        with a separator when the resulting ids can be split unambiguously.
        """
        if pieces and len(self._divider_ids) == 1:
            texts = [
                _PIECE_SEPARATOR.join((*batch, ""))
                for batch in batched(pieces, _PIECES_PER_TEXT)
            ]
            ids = np.concatenate(self._library_ids(texts))
            separator_positions = np.flatnonzero(ids == self._divider_ids)
            if len(separator_positions) == len(pieces):
                offsets = np.append(0, separator_positions - np.arange(len(pieces)))
                return split_ids(np.delete(ids, separator_positions), offsets)
        return [ids.tobytes() for ids in self._library_ids(pieces)]

    def _library_ids(self, texts: list[str]) -> list[np.ndarray]:
        encodings = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [np.array(encoding.ids, ID_TYPE) for encoding in encodings]

    def _remember(self, pieces: np.ndarray, ids: np.ndarray) -> None:
        """Cache short pieces. When full, evict the newer half, as frequent pieces appear first."""
        entries = zip(pieces, ids)
        self._cache.update(
            entry for entry in entries if len(entry[0]) <= MAX_CACHED_CHARACTERS
        )
        if len(self._cache) > CACHED_PIECES:
            while len(self._cache) > CACHED_PIECES // 2:
                self._cache.popitem()


def split_ids(ids: np.ndarray, offsets: np.ndarray) -> list[bytes]:
    """Return the token ids between each pair of consecutive offsets as a binary value."""
    data = ids.astype(ID_TYPE).tobytes()
    return [
        data[start:stop]
        for start, stop in pairwise((offsets * ID_TYPE.itemsize).tolist())
    ]


def has_plain_added_tokens(config: dict) -> bool:
    """Check whether all added tokens match literally, regardless of the surrounding text."""
    options = ("single_word", "lstrip", "rstrip", "normalized")
    return not any(
        token[option] for token in config["added_tokens"] for option in options
    )


def _has_known_steps(config: dict) -> bool:
    normalizer = config["normalizer"]
    normalizers = normalizer.get("normalizers", [normalizer]) if normalizer else []
    return (
        all(step in _KNOWN_NORMALIZERS for step in normalizers)
        and config["pre_tokenizer"]
        in (_KEEP_SPACES_PRE_TOKENIZER, _DROP_SPACES_PRE_TOKENIZER)
        and has_plain_added_tokens(config)
    )


def _build_char_class_table() -> np.ndarray:
    """Map each byte pair to the lowest class a character ending in it can have once normalized."""
    char_classes = np.full((256, 256), _VISIBLE, np.uint8)
    for character in map(chr, range(ord("\N{IDEOGRAPHIC SPACE}") + 1)):
        *leading_bytes, last_byte = character.encode()
        suffix_index = (leading_bytes[-1] if leading_bytes else slice(None), last_byte)
        if character.isspace():
            char_classes[suffix_index] = _SPACE
        elif (
            len(leading_bytes) < 2
            and unicodedata.normalize("NFC", character).lower().isalnum()
        ):
            char_classes[suffix_index] = _ALPHANUMERIC
    return char_classes
