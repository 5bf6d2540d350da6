"""Inverted index for exact Jaccard search that exploits set relations (Wang, Qin, Lin, Zhang and Chang, 2017).

All sets store their tokens in the same global order. If two sets overlap enough, their first common token falls
in the prefix of both (prefix filtering). The index skips work in two ways:

* Each posting list is split into blocks by set size, and each block is sorted by the token's position in the set.
  Once a position fails the position filter, the rest of the block is skipped.
* A query set that is very similar to an already evaluated *pivot* set needs no index probe. Its overlaps are derived
  from the pivot's by adding and subtracting the posting lists of the few tokens in which the two differ.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from fractions import Fraction
from typing import NamedTuple

import numpy as np

from reelmart.llm.arrays import (
    find_sorted,
    list_sums,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    run_offsets,
    value_counts,
)


class Sets(NamedTuple):
    """Flattened token sets, where set ``i`` has ``sizes[i]`` tokens.

    Tokens unique to a set sort first and count toward its size, but are not stored.
    """

    tokens: np.ndarray
    offsets: np.ndarray
    sizes: np.ndarray

    def take(self, indices: np.ndarray) -> Sets:
        """Return the sets at the given indices."""
        lengths = self.offsets[indices + 1] - self.offsets[indices]
        return Sets(
            self.tokens[concat_ranges(self.offsets[indices], lengths)],
            lengths_to_offsets(lengths),
            self.sizes[indices],
        )

    def only(self, mask: np.ndarray) -> Sets:
        """Filter the stored tokens with a boolean mask, leaving ``sizes`` unchanged."""
        return Sets(
            self.tokens[mask], lengths_to_offsets(mask)[self.offsets], self.sizes
        )

    def of(self, index: int) -> np.ndarray:
        """Return the stored tokens of the set at ``index``."""
        return self.tokens[self.offsets[index] : self.offsets[index + 1]]


class SkipIndex:
    """Finds the indexed sets whose Jaccard similarity to a query set is at least ``threshold``."""

    def __init__(self, sets: Sets, threshold: Fraction):
        self._threshold = threshold
        # Two sets match if overlap * per_overlap >= (size_a + size_b) * per_token.
        self._per_token = threshold.numerator
        self._per_overlap = threshold.numerator + threshold.denominator
        self._vocabulary, codes = np.unique(sets.tokens, return_inverse=True)
        self._sets = sets._replace(tokens=codes)
        self.lookups = 0

        lengths = np.diff(sets.offsets)
        set_ids = parent_indices(lengths)
        positions = concat_ranges(sets.sizes - lengths, lengths)
        order = np.lexsort((sets.sizes[set_ids] << 32 | positions, codes))
        self._holders = set_ids[order]
        self._lists = run_offsets(codes[order])
        self._blocks = run_offsets(codes[order], sets.sizes[self._holders])
        self._first_block = np.searchsorted(self._blocks, self._lists)
        self._block_and_position = (
            parent_indices(np.diff(self._blocks)) << 32 | positions[order]
        )

    def answers(self, queries: Sets) -> Iterator[tuple[int, np.ndarray]]:
        """Yield ``(query index, matching set ids)`` for a small batch of queries. Similar queries share one lookup."""
        queries = queries._replace(tokens=find_sorted(self._vocabulary, queries.tokens))
        pending = np.argsort(queries.sizes - np.diff(queries.offsets), kind="stable")
        while len(pending):
            pivot = queries.of(pending[0])
            # The last entry is a sentinel for out-of-vocabulary tokens, which do not affect any overlap.
            in_pivot = np.zeros(len(self._vocabulary) + 1, bool)
            in_pivot[pivot] = in_pivot[-1] = True
            batch = queries.take(pending)
            additions = batch.only(~in_pivot[batch.tokens])
            is_similar = (
                np.diff(additions.offsets) <= float(self._threshold) / 2 * batch.sizes
            )
            similar = np.flatnonzero(is_similar)
            yield from zip(
                pending[similar],
                self._derive(
                    pivot, in_pivot, batch.take(similar), additions.take(similar)
                ),
            )
            pending = pending[~is_similar]

    def _derive(
        self, pivot: np.ndarray, in_pivot: np.ndarray, queries: Sets, additions: Sets
    ) -> Iterator[np.ndarray]:
        """Probe the index once for the pivot, then derive each query's matches incrementally.

        The pivot's overlap bound is relaxed to allow for the extra tokens that any query has.
        """
        size_term = (
            self._per_token * queries.sizes
            - self._per_overlap * np.diff(additions.offsets)
        ).min()
        candidate_ids = self._look_up(
            pivot, size_term, int(queries.sizes.min()), int(queries.sizes.max())
        )
        candidates = self._sets.take(candidate_ids)
        overlaps = list_sums(in_pivot[candidates.tokens], candidates.offsets, np.int32)
        is_viable = overlaps >= self._needed(size_term, candidates.sizes)
        viable_ids = candidate_ids[is_viable]
        overlaps = overlaps[is_viable]
        sizes = candidates.sizes[is_viable]

        pivot_tokens = np.sort(pivot[pivot >= 0])
        added_tokens, _ = value_counts(additions.tokens)
        pivot_matrix = self._holdings(pivot_tokens, viable_ids)
        added_matrix = self._holdings(added_tokens, viable_ids)
        for i, size in enumerate(queries.sizes):
            added = added_matrix[np.searchsorted(added_tokens, additions.of(i))].sum(
                axis=0, dtype=np.int32
            )
            removed = pivot_matrix[
                np.isin(pivot_tokens, queries.of(i), invert=True, kind="table")
            ].sum(axis=0, dtype=np.int32)
            yield viable_ids[
                overlaps + added - removed
                >= self._needed(self._per_token * size, sizes)
            ]

    def _look_up(
        self,
        tokens: np.ndarray,
        size_term: int,
        min_query_size: int,
        max_query_size: int,
    ) -> np.ndarray:
        """Return the ids of the candidate sets that pass the prefix, length and position filters."""
        self.lookups += 1
        min_size = math.ceil(min_query_size * self._threshold)
        max_size = math.floor(max_query_size / self._threshold)
        remaining = np.arange(len(tokens), 0, -1)
        in_prefix = (tokens >= 0) & (remaining >= self._needed(size_term, min_size))
        first_blocks = self._first_block[tokens[in_prefix]]
        counts = self._first_block[tokens[in_prefix] + 1] - first_blocks
        blocks = concat_ranges(first_blocks, counts)
        sizes = self._sets.sizes[self._holders[self._blocks[blocks]]]
        min_overlap = self._needed(size_term, sizes)
        is_viable = (
            (sizes >= min_size)
            & (sizes <= max_size)
            & (min_overlap <= np.repeat(remaining[in_prefix], counts))
        )
        blocks = blocks[is_viable]
        max_position = (sizes - min_overlap)[is_viable]
        stops = np.searchsorted(
            self._block_and_position, (blocks << 32) + max_position, "right"
        )
        return value_counts(
            self._holders[
                concat_ranges(self._blocks[blocks], stops - self._blocks[blocks])
            ]
        )[0]

    def _needed(self, size_term: int, sizes: np.ndarray | int) -> np.ndarray:
        return np.maximum(
            1, -((size_term + self._per_token * sizes) // -self._per_overlap)
        )

    def _holdings(self, tokens: np.ndarray, set_ids: np.ndarray) -> np.ndarray:
        """Build a token-by-set membership matrix from the posting lists of ``tokens``."""
        column_idx = np.full(len(self._sets.sizes), len(set_ids))
        column_idx[set_ids] = np.arange(len(set_ids))
        lengths = self._lists[tokens + 1] - self._lists[tokens]
        matrix = np.zeros((len(tokens), len(set_ids) + 1), np.uint8)
        if len(set_ids):
            matrix[
                parent_indices(lengths),
                column_idx[self._holders[concat_ranges(self._lists[tokens], lengths)]],
            ] = 1
        return matrix[:, :-1]
