"""Sample distinct SentencePiece segmentations of each text, without replacement, for subword regularisation.

Adding Gumbel noise to the log-probability of every segmentation and keeping the top ``k`` gives a sample without
replacement (Kool, van Hoof and Welling, 2019). A* search finds them without enumerating the rest (Maddison, Tarlow
and Minka, 2014). Its agenda is a priority queue of prefixes, each keyed by the best perturbed score of any
completion. The top prefix is popped and completed by a random walk, which yields the segmentation with that key.
Every unexplored branch is pushed onto the agenda with a Gumbel key truncated at the popped key. The search is
vectorised across all texts in a chunk.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_compact, arrow_udf, col, lit, xxhash64

from reelmart.llm.arrays import (
    from_list_array,
    list_sums,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    run_offsets,
    splitmix64,
    to_list_array,
)
from reelmart.llm.corpus import map_chunks, broadcast_with_code, spread
from reelmart.llm.piece_lattice import DEFAULT_PIECE_MODEL, Lattice, PieceModel

_CHUNK_BYTES = 1024**2
_STEPS_PER_BATCH = 32
# Upper bound on a Gumbel variate generated from 52 random bits.
_MAX_GUMBEL_NOISE = 37.0
# Knuth's linear congruential generator modulo 2**64.
_MULTIPLIER = np.uint64(6364136223846793005)
_INCREMENT = np.uint64(1442695040888963407)

_SAMPLE_SCHEMA = (
    "doc_id long, rank int, ids array<int>, n_pieces long, log_prob double, perturbed double, "
    "log_inclusion double, restores_text boolean"
)


class _Agenda(NamedTuple):
    """Queued prefixes. Each is ``steps`` edges of an earlier path from ``start``, then ``edge`` (-1 if empty)."""

    text: np.ndarray
    key: np.ndarray
    start: np.ndarray
    steps: np.ndarray
    edge: np.ndarray

    def take(self, selection: np.ndarray) -> _Agenda:
        return _Agenda(*(column[selection] for column in self))

    def places(self) -> np.ndarray:
        """Return each prefix's rank within its text, where 0 is the best."""
        return concat_ranges(0, np.diff(run_offsets(self.text)))

    def merged(self, other: _Agenda, top_k: int) -> _Agenda:
        combined = _Agenda(*map(np.concatenate, zip(self, other)))
        combined = combined.take(np.lexsort((-combined.key, combined.text)))
        return combined.take(combined.places() < top_k)

    def keys_at(self, rank: int, n_texts: int) -> np.ndarray:
        """Return each text's key at ``rank``, or negative infinity if it has too few prefixes."""
        keys = np.full(n_texts, -np.inf)
        selected = self.take(self.places() == rank)
        keys[selected.text] = selected.key
        return keys


def sample_segmentations(
    docs: DataFrame,
    k: int = 3,
    alpha: float = 0.5,
    seed: int = 0,
    model_file: str = DEFAULT_PIECE_MODEL,
) -> DataFrame:
    """Sample ``k`` distinct segmentations of each full text, or all if it has fewer. Lower ``alpha`` adds diversity.

    Returns ``doc_id``, a one-based ``rank`` in sampling order, ``ids``, ``n_pieces``, the segmentation's ``log_prob``
    and ``perturbed`` score, and ``restores_text``, which is true if the ids decode to the original text.
    ``log_inclusion`` is the log inclusion probability, given the highest score outside the sample; importance
    weights of ``exp(log_prob - log_inclusion)`` make sums over the sample unbiased.

    The result depends only on ``seed``, the row's ``doc_id`` and its text, so duplicate rows get the same samples,
    and a null id is treated like any other key. A null or empty text has one segmentation with no ids.
    """
    if k < 1:
        raise ValueError("k is at least 1")
    model = broadcast_with_code(docs.sparkSession, PieceModel(model_file))

    def sample_chunk(chunk: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        lattice = model.value.lattice(chunk["text"], alpha)
        paths, threshold = _search(lattice, chunk["seed"].to_numpy().view(np.uint64), k)
        originals = chunk["text"].fill_null("").cast(pa.binary())
        for rank, (popped, edges, offsets) in enumerate(paths, 1):
            ids = lattice.piece[edges]
            log_prob = list_sums(lattice.log_prob[edges], offsets, np.float64)
            columns = {
                "doc_id": chunk["doc_id"].take(popped.text),
                "rank": np.full(len(log_prob), rank, np.int32),
                "ids": to_list_array(ids, offsets),
                "n_pieces": np.diff(offsets),
                "log_prob": log_prob,
                "perturbed": popped.key,
                "log_inclusion": _gumbel_log_survival(
                    log_prob - threshold[popped.text]
                ),
                "restores_text": pc.equal(
                    model.value.decode(ids, offsets), originals.take(popped.text)
                ),
            }
            yield pa.record_batch(columns)

    typed_docs = docs.select(col("doc_id").cast("long"), col("text").cast("string"))
    seeded_docs = spread(typed_docs).withColumn("seed", xxhash64(lit(seed), "doc_id"))
    return map_chunks(seeded_docs, sample_chunk, _SAMPLE_SCHEMA, _CHUNK_BYTES)


def decode_pieces(df: DataFrame, model_file: str = DEFAULT_PIECE_MODEL) -> DataFrame:
    """Decode ``ids`` into a ``text`` column. Null decodes to an empty string, and invalid UTF-8 becomes U+FFFD."""
    model = broadcast_with_code(df.sparkSession, PieceModel(model_file))

    def decode(ids: pa.Array) -> pa.Array:
        decoded = (
            model.value.decode(*from_list_array(ids[start : start + 256]))
            for start in range(0, len(ids), 256)
        )
        return pa.array(
            [
                raw.decode(errors="replace")
                for batch in decoded
                for raw in batch.to_pylist()
            ],
            pa.string(),
        )

    return df.withColumn("text", arrow_udf(decode, "string")(array_compact("ids")))


def _search(
    lattice: Lattice, seeds: np.ndarray, k: int
) -> tuple[list[tuple], np.ndarray]:
    """Return the popped prefixes, path edges and path offsets for each rank, plus each text's next best key."""
    n_texts = len(seeds)
    agenda = _Agenda(
        np.arange(n_texts),
        _gumbel(seeds),
        *np.zeros((2, n_texts), np.int64),
        np.full(n_texts, -1),
    )
    paths, history = [], np.empty(0, np.int64)
    for rank in range(k):
        is_best = agenda.places() == 0
        popped = agenda.take(is_best)
        agenda = agenda.take(~is_best)
        seeds = splitmix64(~seeds)
        edges, offsets = _complete_prefixes(lattice, popped, history, seeds)
        agenda = _push_branches(
            lattice,
            agenda,
            popped,
            edges,
            offsets,
            len(history),
            splitmix64(seeds),
            k - rank,
        )
        paths.append((popped, edges, offsets))
        history = np.concatenate((history, edges))
    return paths, agenda.keys_at(0, n_texts)


def _complete_prefixes(
    lattice: Lattice, popped: _Agenda, history: np.ndarray, seeds: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Extend each prefix to the end of its text. Units are independent, so each gets its own random walk."""
    has_edge = popped.edge >= 0
    parent_edges = history[concat_ranges(popped.start, popped.steps)]
    prefix = np.insert(
        parent_edges,
        lengths_to_offsets(popped.steps)[1:][has_edge],
        popped.edge[has_edge],
    )
    prefix_lengths = popped.steps + has_edge
    completed_units = list_sums(
        lattice.following[prefix] < 0, lengths_to_offsets(prefix_lengths)
    )
    remaining_units = np.diff(lattice.unit_offsets)[popped.text] - completed_units
    first_walk = lengths_to_offsets(remaining_units)
    unit_idx = concat_ranges(completed_units, remaining_units)
    edges = lattice.entries[
        np.repeat(lattice.unit_offsets[popped.text], remaining_units) + unit_idx
    ]
    mid_unit_idx = np.flatnonzero(has_edge)[
        lattice.following[popped.edge[has_edge]] >= 0
    ]
    edges[first_walk[mid_unit_idx]] = lattice.following[popped.edge[mid_unit_idx]]

    rng_state = splitmix64(
        np.repeat(seeds[popped.text], remaining_units)
        + unit_idx.view(np.uint64)
        + np.uint64(1)
    )
    walks = np.arange(len(edges))
    steps = []
    lengths = np.zeros(len(edges), np.int64)
    while len(walks):
        residual = (rng_state >> 11).view(np.int64) * 2.0**-53 - lattice.share[edges]
        pending = np.flatnonzero(residual >= 0)
        residual = residual[pending]
        while len(pending):
            edges[pending] = candidates = edges[pending] + 1
            residual -= lattice.share[candidates]
            still_pending = np.flatnonzero(residual >= 0)
            pending = pending[still_pending]
            residual = residual[still_pending]
        steps.append((walks, edges))
        lengths[walks] = len(steps)
        edges = lattice.following[edges]
        active = np.flatnonzero(edges >= 0)
        walks = walks[active]
        edges = edges[active]
        rng_state = rng_state[active] * _MULTIPLIER + _INCREMENT

    walk_offsets = lengths_to_offsets(lengths)
    prefix_offsets = lengths_to_offsets(prefix_lengths)
    offsets = walk_offsets[first_walk] + prefix_offsets
    path = np.empty(offsets[-1], np.int64)
    path[concat_ranges(offsets[:-1], prefix_lengths)] = prefix
    starts = walk_offsets[:-1] + np.repeat(prefix_offsets[1:], remaining_units)
    for step, (walks, edges) in enumerate(steps):
        path[starts[walks] + step] = edges
    return path, offsets


def _push_branches(
    lattice: Lattice,
    agenda: _Agenda,
    popped: _Agenda,
    path: np.ndarray,
    offsets: np.ndarray,
    base_offset: int,
    seeds: np.ndarray,
    top_k: int,
) -> _Agenda:
    """Push each path's unexplored branches onto the agenda, stopping once no noise could put one in the ``top_k``."""
    lengths = np.diff(offsets)
    prefix_lengths = popped.steps + (popped.edge >= 0)
    walks = np.flatnonzero(lengths)
    steps = np.arange(_STEPS_PER_BATCH)
    base_log_prob = np.zeros(len(walks))
    threshold = agenda.keys_at(top_k - 1, len(seeds))
    while len(walks):
        in_bounds = steps < lengths[walks, None]
        edges = path[(offsets[walks, None] + steps) * in_bounds]
        cum_log_prob = np.cumsum(
            np.column_stack((base_log_prob, lattice.log_prob[edges] * in_bounds)),
            axis=1,
        )
        row, column = np.nonzero(in_bounds & (steps >= prefix_lengths[walks, None]))
        counts = lattice.siblings[edges[row, column]]
        branch = concat_ranges(lattice.first_sibling[edges[row, column]], counts)
        parent_idx = parent_indices(counts)
        row, column = row[parent_idx], column[parent_idx]

        walk, step = walks[row], steps[column]
        text = popped.text[walk]
        noise = _gumbel(
            seeds[text] + (step << 24 | lattice.piece[branch]).view(np.uint64)
        )
        untruncated_keys = cum_log_prob[row, column] + lattice.log_prob[branch] + noise
        eligible = np.flatnonzero(
            (branch != edges[row, column]) & (untruncated_keys > threshold[text])
        )
        keys = -np.logaddexp(-popped.key[walk[eligible]], -untruncated_keys[eligible])
        agenda = agenda.merged(
            _Agenda(
                text[eligible],
                keys,
                base_offset + offsets[walk[eligible]],
                step[eligible],
                branch[eligible],
            ),
            top_k,
        )

        threshold = agenda.keys_at(top_k - 1, len(seeds))
        # Process more steps per batch as the number of active walks shrinks.
        steps = (
            steps[-1]
            + 1
            + np.arange(min(2 * len(steps), max(_STEPS_PER_BATCH, 4_096 // len(walks))))
        )
        active = (steps[0] < lengths[walks]) & (
            cum_log_prob[:, -1] + _MAX_GUMBEL_NOISE > threshold[popped.text[walks]]
        )
        walks = walks[active]
        base_log_prob = cum_log_prob[active, -1]
    return agenda


def _gumbel(seeds: np.ndarray) -> np.ndarray:
    return -np.log(-np.log(((splitmix64(seeds) >> 12) + 0.5) * 2.0**-52))


def _gumbel_log_survival(margin: np.ndarray) -> np.ndarray:
    """Return ``log P(margin + Gumbel noise > 0)``, approximated by ``margin`` itself when it is very negative."""
    return np.where(
        margin < -30, margin, np.log(-np.expm1(-np.exp(margin.clip(-30, 30))))
    )
