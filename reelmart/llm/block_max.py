"""Block-max WAND (Ding and Suel, 2011) for a batch of queries, processing one shard's posting lists at a time.

A document is a *pivot* for a query if the summed upper bounds of the query's posting lists at that document reach
the query's threshold, which is its k-th best score so far. Blocks without a pivot are skipped, and each scored
block may raise the threshold for all later blocks and shards.

Advancing cursors one posting at a time would be slow in Python, so the bounds are summed with vectorized operations.
To allow this, all long lists share the same document-range blocks and record their maximum impact per block. A short
list averages less than one posting per range, so each posting acts as its own block and its bound is exact.
"""

from __future__ import annotations

from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from reelmart.llm.arrays import (
    list_sums,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    run_offsets,
)

_BLOCK_SIZE = 16
_DECIMALS = 6
# Approximate total number of bounds and postings in each group of queries processed together.
_MAX_CELLS = 2_000_000


class PostingLists(NamedTuple):
    """A shard's postings: term ``i`` starts at ``offsets[i]`` in ``places`` (``doc_ids`` indices) and ``impacts``."""

    doc_ids: np.ndarray
    terms: pa.Array
    offsets: np.ndarray
    places: np.ndarray
    impacts: np.ndarray


class BlockMaxSearch:
    """Track the top ``k`` documents per query, given flat ``terms`` and ``weights`` delimited by ``offsets``."""

    def __init__(
        self,
        query_ids: np.ndarray,
        terms: pa.Array,
        weights: np.ndarray,
        offsets: np.ndarray,
        k: int,
    ):
        self._query_ids = query_ids
        self._weights = weights
        self._offsets = offsets
        self._terms = terms.dictionary_encode()
        self._scores = np.full((len(query_ids), k), -1.0)
        self._doc_ids = np.zeros((len(query_ids), k), np.int64)
        self.blocks_seen = self.blocks_scored = 0

    def results(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the query ids, document ids and scores of the current top-k hits."""
        query_indices, ranks = np.nonzero(self._scores >= 0)
        return (
            self._query_ids[query_indices],
            self._doc_ids[query_indices, ranks],
            self._scores[query_indices, ranks],
        )

    def visit(self, shard: PostingLists) -> None:
        """Search one shard and update each query's top-k hits."""
        padded_size = -(-len(shard.doc_ids) // _BLOCK_SIZE) * _BLOCK_SIZE
        # Append an empty sentinel list for terms that are missing from the shard.
        lengths = np.append(np.diff(shard.offsets), 0)
        long_lists = np.flatnonzero(lengths >= max(padded_size / _BLOCK_SIZE, 2))
        list_to_column = np.full(len(lengths), -1)
        list_to_column[long_lists] = np.arange(len(long_lists))
        postings = concat_ranges(shard.offsets[long_lists], lengths[long_lists])
        impacts = np.zeros((padded_size, len(long_lists)))
        impacts[shard.places[postings], parent_indices(lengths[long_lists])] = (
            shard.impacts[postings]
        )
        impacts = impacts.reshape(
            padded_size // _BLOCK_SIZE, _BLOCK_SIZE, len(long_lists)
        )
        block_maxima = impacts.max(axis=1)
        doc_ids = np.resize(shard.doc_ids, padded_size).reshape(-1, _BLOCK_SIZE)

        list_ids = (
            pc.index_in(self._terms.dictionary, shard.terms)
            .fill_null(-1)
            .take(self._terms.indices)
            .to_numpy()
        )
        columns = list_to_column[list_ids]
        short_lengths = np.where(columns < 0, lengths[list_ids], 0)
        cell_offsets = lengths_to_offsets(
            list_sums(short_lengths, self._offsets) + padded_size + len(long_lists)
        )
        for start, end in pairwise(run_offsets(cell_offsets[:-1] // _MAX_CELLS)):
            term_slice = slice(self._offsets[start], self._offsets[end])
            query_indices = parent_indices(np.diff(self._offsets[start : end + 1]))
            weights = self._weights[term_slice]
            counts = short_lengths[term_slice]
            postings = concat_ranges(shard.offsets[list_ids[term_slice]], counts)
            cells = (
                np.repeat(query_indices * padded_size, counts) + shard.places[postings]
            )
            short_scores = np.bincount(
                cells,
                np.repeat(weights, counts) * shard.impacts[postings],
                (end - start) * padded_size,
            )
            short_scores = short_scores.reshape(end - start, -1, _BLOCK_SIZE)

            is_long = columns[term_slice] >= 0
            long_weights = np.zeros((end - start, len(long_lists)))
            long_weights[query_indices[is_long], columns[term_slice][is_long]] = (
                weights[is_long]
            )
            # Add a margin for score rounding so that ties are never pruned.
            upper_bounds = (
                short_scores.max(axis=2) + long_weights @ block_maxima.T
            ).T + 10.0**-_DECIMALS
            thresholds = self._scores[start:end, -1]
            self.blocks_seen += upper_bounds.size
            for block in np.flatnonzero((upper_bounds >= thresholds).any(axis=1)):
                active_queries = np.flatnonzero(upper_bounds[block] >= thresholds)
                self.blocks_scored += len(active_queries)
                scores = (
                    short_scores[active_queries, block]
                    + long_weights[active_queries] @ impacts[block].T
                )
                self._admit(
                    start + active_queries,
                    doc_ids[block],
                    np.where(scores > 0, scores.round(_DECIMALS), -2),
                )

    def _admit(
        self, query_indices: np.ndarray, doc_ids: np.ndarray, scores: np.ndarray
    ) -> None:
        meets_threshold = scores.max(axis=1) >= self._scores[query_indices, -1]
        query_indices = query_indices[meets_threshold]
        scores = np.hstack((self._scores[query_indices], scores[meets_threshold]))
        doc_ids = np.hstack(
            (
                self._doc_ids[query_indices],
                np.broadcast_to(doc_ids, (len(query_indices), _BLOCK_SIZE)),
            )
        )
        top_k_indices = np.lexsort((doc_ids, -scores))[:, : self._scores.shape[1]]
        self._scores[query_indices] = np.take_along_axis(scores, top_k_indices, axis=1)
        self._doc_ids[query_indices] = np.take_along_axis(
            doc_ids, top_k_indices, axis=1
        )
