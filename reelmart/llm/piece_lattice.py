"""Load a SentencePiece vocabulary and build the lattice of all segmentations for a batch of texts."""

from __future__ import annotations

from functools import cached_property
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from sentencepiece import SentencePieceProcessor

from reelmart.llm.arrays import (
    list_sums,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
)
from reelmart.llm.token_ids import tokenizer_path
from reelmart.llm.words import split_before, text_bytes

DEFAULT_PIECE_MODEL = "piece_bpe_32k.model"


class Lattice(NamedTuple):
    """Segmentation lattice: texts split into *units* that no piece can cross, with one graph per distinct unit.

    The units of text ``i`` start at ``unit_offsets[i]`` in ``entries``, which holds the first edge of each unit's
    start node. A node's outgoing edges are contiguous. Each edge has a ``piece``, a ``log_prob`` conditional on its
    source node, and that node's first edge (``first_sibling``) and out-degree (``siblings``). ``following`` is the
    first edge of its target node, or -1 at the end of a unit. ``share`` is the edge's probability, or infinity for
    the last edge of a node.
    """

    entries: np.ndarray
    unit_offsets: np.ndarray
    piece: np.ndarray
    log_prob: np.ndarray
    share: np.ndarray
    first_sibling: np.ndarray
    siblings: np.ndarray
    following: np.ndarray


class PieceModel:
    """The vocabulary of a SentencePiece model with byte fallback, and a log-probability for each piece.

    A unigram model provides log-probabilities. A BPE model only ranks its pieces, so theirs follow Zipf's law. Texts
    are not normalised, apart from the leading space that SentencePiece adds, so decoding is lossless.
    """

    def __init__(self, model_file: str = DEFAULT_PIECE_MODEL):
        model = SentencePieceProcessor(model_file=str(tokenizer_path(model_file)))
        vocabulary = [model.id_to_piece(piece) for piece in range(len(model))]
        self._byte_pieces = np.array(
            [piece for piece in range(len(model)) if model.is_byte(piece)]
        )
        if len(self._byte_pieces) != 256:
            raise ValueError("the model needs byte fallback to spell every text")
        special_checks = (
            model.is_control,
            model.is_unknown,
            model.is_unused,
            model.is_byte,
        )
        normal_pieces = [
            piece
            for piece in range(len(model))
            if not any(check(piece) for check in special_checks)
        ]
        self._pieces = {
            vocabulary[piece].replace("▁", " ").encode(): piece
            for piece in normal_pieces
        }

        surfaces = {piece: surface for surface, piece in self._pieces.items()}
        surfaces |= {
            piece: bytes([value]) for value, piece in enumerate(self._byte_pieces)
        }
        self._surfaces, self._starts = text_bytes(
            pa.array([surfaces.get(piece) for piece in range(len(model))])
        )

        self.log_probs = np.array(
            [model.get_score(piece) for piece in range(len(model))]
        )
        if (self.log_probs == self.log_probs.round()).all():
            zipf = 1 / (np.arange(len(normal_pieces)) + 10)
            self.log_probs[normal_pieces] = np.log(zipf / zipf.sum())
        self.log_probs[self._byte_pieces] = self.log_probs[normal_pieces].min()

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
        """Decode lists of ids to bytes, stripping the leading space. Control and unknown ids are skipped."""
        ids = np.where((ids >= 0) & (ids < len(self.log_probs)), ids, -1).astype(
            np.int64
        )
        lengths = np.append(np.diff(self._starts), 0)[ids]
        data = self._surfaces[concat_ranges(self._starts[ids], lengths)].tobytes()
        bounds = lengths_to_offsets(list_sums(lengths, offsets)).tolist()
        return pa.array(
            [
                data[start:stop].removeprefix(b" ")
                for start, stop in zip(bounds, bounds[1:])
            ],
            pa.binary(),
        )

    def lattice(self, texts: pa.Array, alpha: float) -> Lattice:
        """Build a lattice that weights each path by the product of its piece probabilities, raised to ``alpha``."""
        data, offsets = text_bytes(texts)
        is_nonempty = np.diff(offsets) > 0
        data = np.insert(data, offsets[:-1][is_nonempty], ord(" "))
        offsets = offsets + lengths_to_offsets(is_nonempty)
        is_boundary = np.ones(len(data), bool)
        is_boundary[1:] = self._never_joined.take(
            data[:-1].astype(np.uint16) << 8 | data[1:]
        )
        units = split_before(data, offsets, is_boundary)

        data, offsets = text_bytes(units.vocabulary)
        unit_sizes = np.diff(offsets)
        remaining_bytes = np.repeat(offsets[1:], unit_sizes) - np.arange(len(data))
        first_edge, piece, target = self._edges(data, remaining_bytes)
        degree = np.diff(first_edge)
        scores = (alpha * self.log_probs)[piece]

        # Backward pass: log-sum-exp over all paths from a node to the end of its unit. The last entry is the end node.
        backward = np.zeros(len(data) + 1)
        ends = offsets[1:]
        for distance in range(1, unit_sizes.max(initial=0) + 1):
            ends = ends[unit_sizes >= distance]
            unit_sizes = unit_sizes[unit_sizes >= distance]
            nodes = ends - distance
            edges = concat_ranges(first_edge[nodes], degree[nodes])
            node_idx = parent_indices(degree[nodes])
            log_weights = scores[edges] + backward[target[edges]]
            max_log_weight = np.full(len(nodes), -np.inf)
            np.maximum.at(max_log_weight, node_idx, log_weights)
            backward[nodes] = max_log_weight + np.log(
                np.bincount(node_idx, np.exp(log_weights - max_log_weight[node_idx]))
            )

        source = parent_indices(degree)
        log_prob = scores + backward[target] - backward[source]
        prob = np.exp(log_prob)
        prob[first_edge[1:] - 1] = np.inf
        entries, first_edge[-1] = first_edge[offsets[units.codes]], -1
        siblings = first_edge[source], degree[source]
        return Lattice(
            entries, units.offsets, piece, log_prob, prob, *siblings, first_edge[target]
        )

    def _edges(
        self, data: np.ndarray, remaining_bytes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the edge offsets for each byte position, and the edges' pieces and target nodes, longest first."""
        slots, first_child, piece_by_state = self._trie
        nodes = np.arange(len(data))
        states = np.zeros(len(data), np.int64)
        degree = np.zeros(len(data), np.int64)
        matches = []
        size = 0
        while len(nodes):
            slot = slots[states << 8 | data[nodes + size]]
            states = (first_child[states] + slot) * (slot > 0)
            size = size + 1
            matched = np.flatnonzero(piece_by_state[states] >= 0)
            sources = nodes[matched]
            degree[sources] += 1
            matches.append(
                (size, sources, degree[sources], piece_by_state[states[matched]])
            )
            active = np.flatnonzero((slot > 0) & (remaining_bytes[nodes] > size))
            nodes, states = nodes[active], states[active]
        unmatched = np.flatnonzero(degree == 0)
        matches.append((1, unmatched, 1, self._byte_pieces[data[unmatched]]))

        first_edge = lengths_to_offsets(np.maximum(degree, 1))
        piece = np.empty(first_edge[-1], np.int32)
        target = np.empty(first_edge[-1], np.int64)
        for size, sources, offset_from_end, pieces in matches:
            edges = first_edge[sources + 1] - offset_from_end
            piece[edges], target[edges] = pieces, np.where(
                remaining_bytes[sources] > size, sources + size, -1
            )
        return first_edge, piece, target

    @cached_property
    def _trie(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Piece trie. The next state is ``first_child[state] + slots[state * 256 + byte]``, unless that slot is 0."""
        prefixes = {
            surface[:size]
            for surface in self._pieces
            for size in range(len(surface) + 1)
        }
        state_ids = {
            prefix: state
            for state, prefix in enumerate(sorted(prefixes, key=lambda p: (len(p), p)))
        }
        parents, last_bytes = np.array(
            [(state_ids[prefix[:-1]], prefix[-1]) for prefix in state_ids if prefix]
        ).T
        first_child = np.searchsorted(parents, np.arange(len(state_ids)))
        slots = np.zeros(len(state_ids) << 8, np.uint8)
        slots[parents << 8 | last_bytes] = (
            np.arange(1, len(state_ids)) - first_child[parents]
        )
        return (
            slots,
            first_child,
            np.array([self._pieces.get(prefix, -1) for prefix in state_ids], np.int32),
        )

    @cached_property
    def _never_joined(self) -> np.ndarray:
        """Lookup table marking the byte pairs that are not adjacent in any piece."""
        is_boundary = np.ones(1 << 16, bool)
        is_boundary[
            [
                a << 8 | b
                for surface in self._pieces
                for a, b in zip(surface, surface[1:])
            ]
        ] = False
        return is_boundary
