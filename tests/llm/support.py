"""Small test corpora. All texts are synthetic."""

import random

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from floorstream.llm.queries import BYTE_VOCABULARY, WORD_VOCABULARY
from floorstream.llm.tokenizing import resolve_tokenizer_path

VOCABULARIES = [WORD_VOCABULARY, BYTE_VOCABULARY]
SYLLABLES = [
    "an",
    "ber",
    "cho",
    "dé",
    "el",
    "fra",
    "gü",
    "in",
    "ko",
    "lu",
    "ña",
    "or",
    "th",
    "ve",
]
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f",
    "word",
    "  It's 1234.5, isn't it?  THEY'RE 'quoted' \n\n\tdone.  ",
    "<|endoftext|>a<|startoftext|> <|endoftext|>. <|ENDOFTEXT|> <|endoftext",
    "İ. ΟΔΟΣ, Straße! é= ≠ ́x ǅ; ﬁ ²½",
    "a  b  　\nc\u0085 d\x1c e​ f\x00g﻿",
    "漢字かな交じり文、한국어 😀👍🏽 مرحبا नमस्ते",
    "!!! ??? 123 456 --- ...",
    "a" * 700 + "bc" * 200 + " " + "=" * 333,
]


def random_text(seed: int, num_words: int, syllables: list[str] = SYLLABLES) -> str:
    """Generate a text of random words, deterministic for a given seed."""
    rng = random.Random(seed)
    word_syllables = (
        rng.choices(syllables, k=rng.randint(1, 4)) for _ in range(num_words)
    )
    return " ".join(map("".join, word_syllables))


def edge_case_rows() -> list[tuple[int | None, str | None]]:
    """Return (doc_id, text) rows with nulls, duplicates, ties and one multi-block text."""
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        *((20 + n, random_text(n, 30 * n)) for n in range(12)),
    ]
    duplicates = [
        (None, random_text(50, 40)),
        (None, None),
        (25, random_text(51, 40)),
        rows[-1],
        (-7, rows[-2][1]),
    ]
    return [*rows, *duplicates, (2**62 + 1, random_text(52, 400_000))]


def documents(spark, rows, num_partitions: int = 3):
    """Create a DataFrame from (doc_id, text) rows."""
    ids, texts = zip(*rows) if rows else ((), ())
    table = pa.table(
        {"doc_id": pa.array(ids, pa.int64()), "text": pa.array(texts, pa.string())}
    )
    return spark.createDataFrame(table).repartition(num_partitions)


def reference_tokenizer(name: str) -> Tokenizer:
    return Tokenizer.from_file(resolve_tokenizer_path(name))


def reference_token_ids(name: str, texts: list[str | None]) -> list[list[int]]:
    """Return the token ids that the ``tokenizers`` library produces for each whole text."""
    inputs = [text or "" for text in texts]
    encodings = reference_tokenizer(name).encode_batch_fast(
        inputs, add_special_tokens=False
    )
    return [encoding.ids for encoding in encodings]


def unpacked(ids: bytes) -> list[int]:
    return np.frombuffer(ids, "<u4").tolist()
