"""Build each document's word shingle set, ordered by ascending document frequency across the corpus."""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, lit, pmod, xxhash64

from reelmart.llm.arrays import find_sorted, run_offsets, splitmix64, value_counts
from reelmart.llm.corpus import Corpus, map_chunks, broadcast_with_code
from reelmart.llm.exchange import (
    SHUFFLE_BLOCK_SCHEMA,
    from_shuffle_blocks,
    map_buckets,
    split_settled_blocks,
    to_shuffle_blocks,
)
from reelmart.llm.words import hash_ngrams, split_words
from reelmart.operators.skew import get_hot_key_threshold

_TEXT_BYTES_PER_BUCKET = 6 * 1024**2

# Maximum number of frequent shingles ranked from a sample, and the minimum document frequency in that sample.
_COMMON_SHINGLES = 1_000_000
_SAMPLED_HOLDERS = 20

_SETS = "doc_id long, size long, digest binary, anchor long, tokens array<long>"
_LONG = pa.int64()
_SET_TYPES = pa.schema(
    dict(
        doc_id=_LONG,
        size=_LONG,
        digest=pa.binary(),
        anchor=_LONG,
        tokens=pa.list_(_LONG),
    )
)


def build_ordered_shingle_sets(
    corpus: Corpus, shingle_words: int, threshold: Fraction
) -> DataFrame:
    """Return the ``doc_id`` and shingle set ``size`` of each document. Shingles are 64-bit hashes.

    Most documents share too few shingles to reach ``threshold`` with any other document. The rest also get
    ``tokens`` (their shared shingles, rarest first), a ``digest`` of the size and tokens, and an ``anchor`` (the
    most common earliest document among those tokens). Near-duplicates usually have the same anchor.
    """
    buckets = corpus.tasks(_TEXT_BYTES_PER_BUCKET)
    frequent_bc = broadcast_with_code(
        corpus.docs.sparkSession, _find_frequent_shingles(corpus, shingle_words)
    )
    blocks_df = map_chunks(
        corpus.texts(),
        lambda chunk: _partition_shingles(
            chunk, shingle_words, frequent_bc.value, buckets
        ),
        SHUFFLE_BLOCK_SCHEMA,
    )
    doc_freqs_df = map_buckets(
        blocks_df,
        buckets,
        partial(_count_document_frequencies, buckets=buckets),
        SHUFFLE_BLOCK_SCHEMA,
    )
    return map_buckets(
        doc_freqs_df, buckets, partial(_assemble_sets, threshold=threshold), _SETS
    )


def _extract_shingles(
    chunk: pa.RecordBatch, shingle_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct shingles as one flat array, and the shingle count per text.

    A text that has words, but fewer than ``shingle_words``, produces a single shingle.
    """
    words = split_words(pc.ascii_lower(chunk["text"]))
    hashes = words.hashes()
    ngrams, offsets = hash_ngrams(hashes, words.offsets, shingle_words)
    shingle_sets = [
        value_counts(ngrams[start:stop])[0] for start, stop in pairwise(offsets)
    ]
    for row in np.flatnonzero((words.counts > 0) & (words.counts < shingle_words)):
        doc_hashes = hashes[words.offsets[row] : words.offsets[row + 1]]
        shingle_sets[row] = np.array(
            [xxhash.xxh3_64_intdigest(doc_hashes.tobytes())], np.uint64
        )
    return np.concatenate(shingle_sets).view(np.int64), np.array(
        [len(shingles) for shingles in shingle_sets]
    )


def _find_frequent_shingles(corpus: Corpus, shingle_words: int) -> np.ndarray:
    """Sample the corpus for hot keys: shingles too frequent to count in a single task.

    Each is returned with a rank above any exact count and the smallest sampled ``doc_id`` that contains it.
    The join is exact under any shingle ordering, so sampling only affects how shingles are processed.
    """
    hot_key_threshold = get_hot_key_threshold(corpus.docs.sparkSession)
    if corpus.rows < hot_key_threshold:
        return np.empty((3, 0), np.int64)

    def explode_shingles(chunk: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        tokens, sizes = _extract_shingles(chunk, shingle_words)
        yield pa.record_batch(
            {"token": tokens, "doc_id": np.repeat(chunk["doc_id"].to_numpy(), sizes)}
        )

    sample_df = corpus.texts().filter(
        pmod(xxhash64("doc_id"), lit(hot_key_threshold)) < _SAMPLED_HOLDERS
    )
    by_token = map_chunks(
        sample_df, explode_shingles, "token long, doc_id long"
    ).groupBy("token")
    ranked_df = by_token.agg((count("*") + corpus.rows).alias("rank"), F.min("doc_id"))
    frequent_df = ranked_df.filter(
        col("rank") >= corpus.rows + _SAMPLED_HOLDERS
    ).orderBy(desc("rank"), "token")
    return np.stack(
        [
            column.to_numpy()
            for column in frequent_df.limit(_COMMON_SHINGLES).toArrow().sort_by("token")
        ]
    )


def _partition_shingles(
    chunk: pa.RecordBatch, shingle_words: int, frequent: np.ndarray, buckets: int
) -> Iterator[pa.RecordBatch]:
    """Partition infrequent shingles by hash for counting.

    Frequent shingles and set sizes (encoded as rank 0) bypass counting and are partitioned by document.
    """
    tokens, sizes = _extract_shingles(chunk, shingle_words)
    doc_ids = chunk["doc_id"].to_numpy()
    token_doc_ids = np.repeat(doc_ids, sizes)
    frequent_idx = find_sorted(frequent[0], tokens)
    is_rare = frequent_idx < 0
    yield to_shuffle_blocks(
        tokens[is_rare].view(np.uint64),
        buckets,
        (tokens[is_rare], token_doc_ids[is_rare]),
    )
    frequent_records = np.vstack(
        (token_doc_ids[~is_rare], frequent[:, frequent_idx[~is_rare]])
    )
    records = np.hstack(
        (np.stack((doc_ids, sizes, 0 * sizes, doc_ids)), frequent_records)
    )
    yield to_shuffle_blocks(splitmix64(records[0]), buckets, records, settled=True)


def _count_document_frequencies(
    batches: Iterator[pa.RecordBatch], buckets: int
) -> Iterator[pa.RecordBatch]:
    """Emit each shared shingle's document frequency and smallest ``doc_id`` for every document that contains it."""
    pending_blocks = []
    for batch in batches:
        settled, unsettled = split_settled_blocks(batch)
        pending_blocks.append(unsettled)
        yield settled
    tokens, doc_ids = from_shuffle_blocks(pending_blocks, 2)
    order = np.argsort(tokens)
    counts = np.diff(run_offsets(tokens[order]))
    order = order[np.repeat(counts > 1, counts)]
    counts = counts[counts > 1]
    tokens, doc_ids = tokens[order], doc_ids[order]
    min_doc_ids = np.minimum.reduceat(doc_ids, run_offsets(tokens)[:-1])
    records = np.stack(
        (doc_ids, tokens, np.repeat(counts, counts), np.repeat(min_doc_ids, counts))
    )
    records = records.take(np.argsort(doc_ids), axis=1)
    yield to_shuffle_blocks(splitmix64(records[0]), buckets, records, settled=True)


def _assemble_sets(
    batches: Iterator[pa.RecordBatch], threshold: Fraction
) -> Iterator[pa.RecordBatch]:
    records = from_shuffle_blocks(batches, 4)
    doc_ids, tokens, ranks, min_doc_ids = records.take(
        np.lexsort(records[[1, 2, 0]]), axis=1
    )
    rows = []
    for start, stop in pairwise(run_offsets(doc_ids).tolist()):
        row = {"doc_id": doc_ids[start], "size": int(tokens[start])}
        if stop - start - 1 >= max(1, threshold * row["size"]):
            candidates, counts = value_counts(min_doc_ids[start + 1 : stop])
            digest = xxhash.xxh3_128_digest(tokens[start:stop].tobytes())
            row |= {
                "digest": digest,
                "anchor": candidates[counts.argmax()],
                "tokens": tokens[start + 1 : stop],
            }
        rows.append(row)
    yield pa.RecordBatch.from_pylist(rows, _SET_TYPES)
