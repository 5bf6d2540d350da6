"""Re-Pair grammar compression of one shard of token ids (Larsson and Moffat, 2000)."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from reelmart.llm.arrays import (
    lengths_to_offsets,
    parent_indices,
    run_offsets,
    splitmix64,
)


class Grammar(NamedTuple):
    """A sequence of symbols and the rules that expand it.

    Symbols below ``alphabet`` are terminals (token ids). Nonterminal ``alphabet + i`` produces ``left[i]`` followed
    by ``right[i]``, and expands to ``lengths[i]`` ids.
    """

    alphabet: int
    left: np.ndarray
    right: np.ndarray
    lengths: np.ndarray
    sequence: np.ndarray

    def extract(self, start: int = 0, stop: int | None = None) -> np.ndarray:
        """Decompress ``ids[start:stop]``, using the expansion lengths to expand only symbols that overlap the range."""
        symbol_lengths = np.concatenate(
            (np.ones(self.alphabet, np.int64), self.lengths)
        )
        offsets = lengths_to_offsets(symbol_lengths[self.sequence])
        stop = offsets[-1] if stop is None else min(stop, offsets[-1])
        if start >= stop:
            return np.empty(0, np.uint32)
        first = np.searchsorted(offsets, start, "right") - 1
        last = np.searchsorted(offsets, stop)
        symbols = self.sequence[first:last]
        positions = offsets[first:last] - start
        ids = np.empty(stop - start, np.uint32)
        while len(symbols):
            # Nonterminals are written at their start position too; their expansion overwrites them later.
            ids[np.maximum(positions, 0)] = symbols
            nonterminals = np.flatnonzero(symbols >= self.alphabet)
            rules = symbols[nonterminals].astype(np.int64) - self.alphabet
            positions = positions[nonterminals]
            left, right = self.left[rules], self.right[rules]
            right_starts = positions + symbol_lengths[left]
            has_left = right_starts > 0
            has_right = right_starts < len(ids)
            symbols = np.concatenate((left[has_left], right[has_right]))
            positions = np.concatenate((positions[has_left], right_starts[has_right]))
        return ids


def compress(ids: np.ndarray, min_count: int = 4) -> Grammar:
    """Replace frequent adjacent pairs with new symbols until no pair occurs ``min_count`` times.

    Each pass replaces every occurrence that is more frequent than the two pairs overlapping it. A rare pair can
    never become frequent, so later passes skip its positions.
    """
    if min_count < 2:
        raise ValueError("a rule must stand for at least two occurrences")
    symbols = ids.astype(np.int64)
    alphabet = int(symbols.max(initial=0)) + 1
    keep_mask = np.ones(len(symbols), bool)
    rules = [np.empty((2, 0), np.int64)]
    symbol_lengths = np.ones(alphabet, np.int64)
    left_pos = np.arange(len(symbols) - 1)
    right_pos = np.arange(1, len(symbols))
    while True:
        pairs, rank = _rank_pairs(
            symbols[left_pos], symbols[right_pos], len(symbol_lengths), min_count
        )
        if not pairs.size:
            break
        overlaps_next = right_pos[:-1] == left_pos[1:]
        selected = _select_non_overlapping_pairs(rank, overlaps_next)
        is_used = np.bincount(rank[selected], minlength=pairs.shape[1] + 1) > 0
        symbols[left_pos[selected]] = (len(symbol_lengths) - 1 + np.cumsum(is_used))[
            rank[selected]
        ]
        keep_mask[right_pos[selected]] = False
        rules.append(pairs[:, is_used[1:]])
        symbol_lengths = np.concatenate(
            (symbol_lengths, symbol_lengths[rules[-1]].sum(axis=0))
        )

        overlapping = selected[np.append(overlaps_next, False)[selected]]
        left_pos[overlapping + 1] = left_pos[overlapping]
        rank[selected] = 0
        active = np.flatnonzero(rank > 0)
        left_pos = left_pos[active]
        right_pos = right_pos[active]
    left, right = np.hstack(rules).astype(np.uint32)
    return Grammar(
        alphabet,
        left,
        right,
        symbol_lengths[alphabet:].astype(np.uint32),
        symbols[keep_mask].astype(np.uint32),
    )


def _rank_pairs(
    left: np.ndarray, right: np.ndarray, num_symbols: int, min_count: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the frequent pairs by ascending count, and each occurrence's 1-based rank among them (0 if rare)."""
    keys = left * num_symbols + right
    index_bits = len(left).bit_length()
    if (num_symbols * num_symbols).bit_length() + index_bits < 64:
        # Sorting keys with the index packed into the low bits is several times faster than argsort.
        packed = np.sort(keys << index_bits | np.arange(len(keys)))
        keys = packed >> index_bits
        order = packed & ((1 << index_bits) - 1)
    else:
        order = np.argsort(keys)
        keys = keys[order]
    runs = run_offsets(keys)
    counts = np.diff(runs)
    frequent = np.flatnonzero(counts >= min_count)
    # Break ties by hash. Breaking them by value would replace only one pair per pass in a repeated run of ascending ids.
    frequent = frequent[
        np.argsort(
            counts[frequent] << 32
            | (splitmix64(keys[runs[frequent]]) >> 32).view(np.int64)
        )
    ]
    run_ranks = np.zeros(len(counts), np.int32)
    run_ranks[frequent] = np.arange(1, len(frequent) + 1)
    rank = np.empty(len(keys), np.int32)
    rank[order] = np.repeat(run_ranks, counts)
    return np.stack(np.divmod(keys[runs[frequent]], num_symbols)), rank


def _select_non_overlapping_pairs(
    rank: np.ndarray, overlaps_next: np.ndarray
) -> np.ndarray:
    """Return the indices of frequent pairs not outranked by an overlapping pair.

    Pairs within a run of one symbol all tie, so every other one is selected.
    """
    is_selected = rank > 0
    is_selected[:-1] &= ~overlaps_next | (rank[:-1] >= rank[1:])
    is_selected[1:] &= ~overlaps_next | (rank[1:] >= rank[:-1])
    tied = np.flatnonzero(is_selected[:-1] & is_selected[1:] & overlaps_next) + 1
    runs = run_offsets(tied - np.arange(len(tied)))
    is_selected[
        tied[(np.arange(len(tied)) - runs[parent_indices(np.diff(runs))]) % 2 == 0]
    ] = False
    return np.flatnonzero(is_selected)
