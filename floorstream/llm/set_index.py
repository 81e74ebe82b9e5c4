"""An inverted index for set similarity joins that exploits set relations (Wang et al. 2017).

*Index-level skipping.* Each token's posting list is split into blocks of equal-sized sets, and each
block is sorted by the token's position in its sets. All sets in a block need the same overlap with
a probe, so the scan stops at the first entry whose token occurs too late to reach that overlap.

*Answer-level skipping.* Very similar probes are grouped, and only the first, the pivot, queries the
index. Its overlap threshold is relaxed by the maximum number of tokens that any member adds. Each
member's overlaps are derived from the pivot's, using the posting lists of the few differing tokens.

A set is represented by its size and its tokens in a global sort order. Tokens unique to one set may
be omitted, as long as they are counted in its size.
"""

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np

from floorstream.llm.arrays import (
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    sorted_distinct,
    segment_sums,
)

# A posting list is long if it contains at least 1 / _LONG_LIST_SHARE of all sets.
_LONG_LIST_SHARE = 8


class _PivotDelta(NamedTuple):
    """A probe's size and the tokens it adds or removes relative to the pivot."""

    size: int
    added: np.ndarray
    removed: np.ndarray


def is_similar[T](overlap: T, size_a: T, size_b: T, threshold_pct: int) -> T:
    """Check if the Jaccard similarity meets the threshold. Accepts numbers, arrays or columns."""
    return 100 * overlap >= threshold_pct * (size_a + size_b - overlap)


class SetIndex:
    """An inverted index for Jaccard similarity search.

    Set ``i`` has size ``sizes[i]`` and the tokens from ``offsets[i]`` to ``offsets[i + 1]``.
    """

    def __init__(
        self,
        sizes: np.ndarray,
        tokens: np.ndarray,
        offsets: np.ndarray,
        threshold_pct: int,
    ):
        self._sizes = sizes
        self._offsets = offsets
        self._percent = threshold_pct
        self._vocabulary, self._codes = np.unique(tokens, return_inverse=True)
        set_ids = parent_indices(offsets)
        # Counting positions from the set's end gives the maximum overlap starting at each token.
        suffix_lengths = offsets[1:][set_ids] - np.arange(len(tokens))
        block_keys = self._codes << 32 | sizes[set_ids]
        order = np.lexsort((-suffix_lengths, block_keys))
        self._entries = set_ids[order]
        self._block_keys, block_lengths = np.unique(block_keys, return_counts=True)
        self._block_starts = lengths_to_offsets(block_lengths)
        self._entry_keys = (parent_indices(self._block_starts) << 32) - suffix_lengths[
            order
        ]
        self._list_starts = lengths_to_offsets(np.bincount(self._codes))
        # Long posting lists are also stored as dense indicator rows, which are much faster to sum.
        self._is_long = np.diff(self._list_starts) * _LONG_LIST_SHARE >= len(sizes)
        self._flag_rows = np.cumsum(self._is_long) - 1
        self._flags = np.zeros((self._is_long.sum(), len(sizes)), np.uint8)
        in_long_list = self._is_long[self._codes]
        self._flags[
            self._flag_rows[self._codes[in_long_list]], set_ids[in_long_list]
        ] = 1

    def answers(self, probes: Iterable[tuple[int, np.ndarray]]) -> Iterator[np.ndarray]:
        """For each (size, tokens) probe, yield the ids of similar sets of equal or smaller size.

        Keep similar probes adjacent so that they can share an index lookup.
        """
        for pivot, group in self._families(probes):
            candidates = self._candidates(pivot, group)
            pivot_overlaps = self._overlaps(pivot, candidates)
            sizes = self._sizes[candidates]
            for member in group:
                overlap_delta = self._holders(member.added) - self._holders(
                    member.removed
                )
                overlaps = pivot_overlaps + overlap_delta[candidates]
                meets_threshold = is_similar(
                    overlaps, member.size, sizes, self._percent
                )
                yield candidates[meets_threshold & (sizes <= member.size)]

    def _families(
        self, probes: Iterable[tuple[int, np.ndarray]]
    ) -> Iterator[tuple[np.ndarray, list[_PivotDelta]]]:
        """Group consecutive probes so similar that every match shares a token with the pivot."""
        pivot, group = None, []
        for size, tokens in probes:
            if group:
                added = np.setdiff1d(tokens, pivot, assume_unique=True)
                removed = np.setdiff1d(pivot, tokens, assume_unique=True)
                if 400 * len(added) <= self._percent * len(pivot) and 2 * len(
                    removed
                ) < len(pivot):
                    group.append(_PivotDelta(size, added, removed))
                    continue
                yield pivot, group
            pivot = tokens
            group = [_PivotDelta(size, tokens[:0], tokens[:0])]
        if group:
            yield pivot, group

    def _candidates(self, pivot: np.ndarray, group: list[_PivotDelta]) -> np.ndarray:
        """Find sets whose first token shared with the pivot is early enough to match a member."""
        threshold_pct = self._percent
        sizes = [member.size for member in group]
        slack = max(len(member.added) for member in group)
        min_size = -(-threshold_pct * min(sizes) // 100)
        positions, codes = self._known(
            pivot[: max(len(pivot) - min_size + slack + 1, 0)]
        )
        starts = self._block_keys.searchsorted(codes << 32 | min_size)
        stops = self._block_keys.searchsorted(codes << 32 | max(sizes), "right")
        blocks = concat_ranges(starts, stops)
        combined_sizes = min(sizes) + (self._block_keys[blocks] & 0xFFFFFFFF)
        min_overlaps = (
            -(-threshold_pct * combined_sizes // (100 + threshold_pct)) - slack
        )
        can_match = len(pivot) - np.repeat(positions, stops - starts) >= min_overlaps
        blocks = blocks[can_match]
        min_overlaps = min_overlaps[can_match]
        scan_stops = self._entry_keys.searchsorted(
            (blocks << 32) - min_overlaps, "right"
        )
        return sorted_distinct(
            self._entries[concat_ranges(self._block_starts[blocks], scan_stops)]
        )

    def _overlaps(self, tokens: np.ndarray, set_ids: np.ndarray) -> np.ndarray:
        is_present = np.zeros(len(self._vocabulary), bool)
        is_present[self._known(tokens)[1]] = True
        starts = self._offsets[set_ids]
        stops = self._offsets[set_ids + 1]
        return segment_sums(
            is_present[self._codes[concat_ranges(starts, stops)]],
            lengths_to_offsets(stops - starts),
        )

    def _holders(self, tokens: np.ndarray) -> np.ndarray:
        """Count how many of the given tokens each indexed set contains."""
        codes = self._known(tokens)[1]
        dense_codes = codes[self._is_long[codes]]
        sparse_codes = codes[~self._is_long[codes]]
        postings = self._entries[
            concat_ranges(
                self._list_starts[sparse_codes], self._list_starts[sparse_codes + 1]
            )
        ]
        dense_counts = self._flags[self._flag_rows[dense_codes]].sum(
            axis=0, dtype=np.int32
        )
        return dense_counts + np.bincount(postings, minlength=len(self._sizes))

    def _known(self, tokens: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the positions and vocabulary codes of the tokens present in the index."""
        codes = self._vocabulary.searchsorted(tokens)
        positions = np.flatnonzero(self._vocabulary.take(codes, mode="clip") == tokens)
        return positions, codes[positions]
