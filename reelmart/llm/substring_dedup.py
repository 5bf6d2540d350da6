"""Remove passages that already occur in an earlier document, using matching statistics over suffix automata.

The corpus is its own reference, so matching all of it against every shard would take quadratic time. Texts are
therefore split into overlapping *segments*, and a first pass over window fingerprints finds *candidate pairs*: a
query segment and an earlier source segment to compare it with. Only source segments go into a reference shard.

Automata for the most referenced segments (boilerplate, heavily duplicated texts) are bounded in size and broadcast,
so their many queries are matched without a shuffle. Queries for all other shards are shuffled to their automaton.
In both cases, only the automata decide what is removed, and they compare the actual words rather than hashes.
"""

from __future__ import annotations

import math
import pickle
from collections.abc import Iterator, Mapping
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    arrow_udf,
    broadcast,
    col,
    collect_list,
    collect_set,
    desc,
    flatten,
    floor,
    inline,
    lit,
    pmod,
    regexp_extract_all,
    struct,
    when,
    xxhash64,
)

from reelmart.llm.arrays import parent_indices, concat_ranges, run_offsets, splitmix64
from reelmart.llm.corpus import (
    Corpus,
    unique_column_name,
    build_corpus,
    map_chunks,
    with_struct_fields,
    workspace,
)
from reelmart.llm.exchange import (
    SHUFFLE_BLOCK_SCHEMA,
    from_shuffle_blocks,
    group_by_salted_key,
    map_buckets,
    split_settled_blocks,
    to_shuffle_blocks,
)
from reelmart.llm.memory import memory_returned
from reelmart.llm.suffix_automaton import SuffixAutomaton, build_automaton
from reelmart.llm.words import (
    HASH_BASES,
    WORD_PATTERN,
    hash_ngrams,
    split_words,
    whitespace_mask,
)
from reelmart.storage.scratch import staged

# Number of consecutive window start positions (in words) per segment.
_SEGMENT = 128
# Adjacent segments of a document are co-located in a shard, so a query that needs both is scanned only once.
_SEGMENTS_TOGETHER = 32
_READERS_PER_TASK = 20_000
_TEXT_BYTES_PER_BUCKET = 6 * 1024**2
_WINDOWS_IN_MEMORY = 1_500_000

_ROUTE = ("doc_id", "segment", "source_id", "source_segment")
_SPANS = "doc_id long, start long, stop long"


def remove_repeated_spans(
    docs: DataFrame,
    min_words: int = 13,
    shard_segments: int = 500,
    broadcast_shards: int = 2,
) -> DataFrame:
    """Remove from ``text`` every span of at least ``min_words`` words that occurs in a document with a smaller id.

    Adds ``n_words`` (the original word count) and ``n_removed``. Words are split on ASCII whitespace and compared
    without normalization. Matching runs against the input, so a passage is retained in its earliest document, as
    are repeats within a single document. Retained text keeps its spacing. Null, empty and unmatched texts are
    returned unchanged, and a full duplicate becomes empty. Rows with a null id are dropped, and duplicate ids keep
    only their maximum text. ``shard_segments`` and ``broadcast_shards`` bound memory and do not affect the result.
    """
    corpus = build_corpus(docs)
    spans_col = unique_column_name(docs, "spans")
    spans_df = _find_repeated_spans(corpus, min_words, shard_segments, broadcast_shards)
    # The collected set is bounded: per shard, a document has at most one maximal span per word.
    doc_spans_df = spans_df.groupBy("doc_id").agg(
        flatten(collect_set(array("start", "stop"))).alias(spans_col)
    )
    joined_df = corpus.docs.join(
        doc_spans_df, corpus.docs["doc_id"] == doc_spans_df["doc_id"], "left"
    )
    # Mark the UDF nondeterministic so Spark does not re-evaluate it in a second worker when its result is filtered.
    remove_spans_udf = arrow_udf(
        _remove_spans_batch, "text string, n_words long, n_removed long"
    ).asNondeterministic()
    return with_struct_fields(
        joined_df.drop(doc_spans_df["doc_id"]),
        remove_spans_udf(col("text").cast("string"), spans_col),
    ).drop(spans_col)


def _find_repeated_spans(
    corpus: Corpus, min_words: int, shard_segments: int, broadcast_shards: int
) -> DataFrame:
    """Return word ranges that cover all matches. Ranges may overlap."""
    if min_words < 1:
        raise ValueError("a span has at least one word")
    spark = corpus.docs.sparkSession
    with workspace(spark) as stage:
        pairs_df = stage(_find_candidate_pairs(corpus, min_words))
        segments_df = stage(
            _extract_segments(
                corpus.texts(),
                _assign_shards(pairs_df, shard_segments, broadcast_shards),
                min_words,
            )
        )
        refs_df = segments_df.filter("is_reference")
        queries_df = segments_df.filter("NOT is_reference")

        automata_df = (
            refs_df.filter("shard < 0")
            .groupBy("shard")
            .applyInArrow(_serialize_automaton, "shard long, automaton binary")
        )
        automata_bc = spark.sparkContext.broadcast(dict(automata_df.collect()))

        def match_broadcast_shards(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            automata = {}
            for batch in batches:
                for shard in set(batch["shard"].unique().to_pylist()) - automata.keys():
                    automata[shard] = SuffixAutomaton(
                        *pickle.loads(automata_bc.value[shard])
                    )
                yield _find_matches(automata, batch, min_words)

        broadcast_spans_df = queries_df.filter("shard < 0").mapInArrow(
            match_broadcast_shards, _SPANS
        )
        build_df = refs_df.filter("shard >= 0")
        probe_df = queries_df.filter("shard >= 0")
        salted_groups = group_by_salted_key(
            build_df, probe_df, "shard", lit(1), _READERS_PER_TASK
        )
        spans_df = staged(
            broadcast_spans_df.union(
                salted_groups.applyInArrow(
                    lambda group: _match_salted_group(group, min_words), _SPANS
                )
            )
        )
        automata_bc.destroy()
        return spans_df


def _find_candidate_pairs(corpus: Corpus, min_words: int) -> DataFrame:
    """Pair the segment of each duplicate window with a segment of an earlier document that contains the window.

    Windows are identified by a 64-bit fingerprint within a bucket of about a million, chosen by a second hash. The
    probability that a collision mispairs a window, leaving it in the text, thus stays near 1e-13 at any corpus size.
    """
    buckets = corpus.tasks(_TEXT_BYTES_PER_BUCKET)
    # A task's shuffle output depends on its chunks, so row order must be deterministic across retries.
    sorted_df = corpus.texts().sortWithinPartitions("doc_id")
    blocks_df = map_chunks(
        sorted_df,
        partial(_partition_windows, min_words=min_words, buckets=buckets),
        SHUFFLE_BLOCK_SCHEMA,
    )
    return map_buckets(
        blocks_df,
        buckets,
        _find_bucket_candidates,
        ", ".join(f"{name} long" for name in _ROUTE),
    ).distinct()


def _partition_windows(
    chunk: pa.RecordBatch, min_words: int, buckets: int
) -> Iterator[pa.RecordBatch]:
    """Deduplicate windows map-side and partition them, so even a frequent passage is shuffled only once per chunk."""
    words = split_words(chunk["text"])
    hashes = words.hashes()
    fingerprints, offsets = hash_ngrams(hashes, words.offsets, min_words, HASH_BASES[0])
    bucket_hashes, _ = hash_ngrams(hashes, words.offsets, min_words, HASH_BASES[1])
    counts = np.diff(offsets)
    doc_ids = np.repeat(chunk["doc_id"].to_numpy(), counts)
    windows = np.stack(
        (fingerprints.view(np.int64), doc_ids, concat_ranges(0, counts) // _SEGMENT)
    )
    earliest_idx, pairs = _deduplicate_windows(windows)
    yield to_shuffle_blocks(
        bucket_hashes[earliest_idx], buckets, windows.take(earliest_idx, axis=1)
    )
    yield to_shuffle_blocks(splitmix64(pairs[0]), buckets, pairs, settled=True)


def _find_bucket_candidates(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    windows = from_shuffle_blocks([], 3)
    for batch in batches:
        settled, unsettled = split_settled_blocks(batch)
        yield pa.record_batch(list(from_shuffle_blocks([settled], 4)), _ROUTE)
        windows = np.hstack((windows, from_shuffle_blocks([unsettled], 3)))
        if windows.shape[1] > _WINDOWS_IN_MEMORY:
            earliest_idx, pairs = _deduplicate_windows(windows)
            windows = windows.take(earliest_idx, axis=1)
            yield pa.record_batch(list(pairs), _ROUTE)
    yield pa.record_batch(list(_deduplicate_windows(windows)[1]), _ROUTE)


def _deduplicate_windows(windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the window indices in each fingerprint's earliest document, and distinct candidate pairs for the rest."""
    fingerprints, doc_ids, segments = windows
    order = np.argsort(fingerprints)
    group_sizes = np.diff(run_offsets(fingerprints[order]))
    repeated_idx = order[np.repeat(group_sizes > 1, group_sizes)]
    group_ids = parent_indices(group_sizes[group_sizes > 1])
    repeated_doc_ids = doc_ids[repeated_idx]
    is_duplicate = (
        repeated_doc_ids
        > np.minimum.reduceat(repeated_doc_ids, run_offsets(group_ids)[:-1])[group_ids]
    )
    source_by_group = np.empty(len(group_sizes), np.int64)
    source_by_group[group_ids[~is_duplicate]] = repeated_idx[~is_duplicate]

    source_idx = np.full(len(order), -1)
    source_idx[repeated_idx[is_duplicate]] = source_by_group[group_ids[is_duplicate]]
    dup_idx = np.flatnonzero(source_idx >= 0)
    pairs = np.stack(
        (
            doc_ids[dup_idx],
            segments[dup_idx],
            doc_ids[source_idx[dup_idx]],
            segments[source_idx[dup_idx]],
        )
    )
    return np.flatnonzero(source_idx < 0), pairs.take(run_offsets(*pairs)[:-1], axis=1)


def _assign_shards(
    pairs_df: DataFrame, shard_segments: int, broadcast_shards: int
) -> DataFrame:
    """Assign each document's segments to shards as references or queries. Broadcast shards have negative ids."""
    sources_df = pairs_df.groupBy("source_id", "source_segment").count()
    num_shards = max(
        1, math.ceil(sources_df.count() / shard_segments) - broadcast_shards
    )
    ranked_df = sources_df.orderBy(desc("count"), "source_id", "source_segment")
    hot_sources_df = ranked_df.limit(broadcast_shards * shard_segments)
    shard_hash = xxhash64(
        "source_id", floor(col("source_segment") / _SEGMENTS_TOGETHER)
    )
    shard = when(col("count").isNull(), pmod(shard_hash, lit(num_shards)))
    shard = shard.otherwise(-1 - pmod(shard_hash, lit(max(broadcast_shards, 1))))
    assigned_df = pairs_df.join(
        broadcast(hot_sources_df), ["source_id", "source_segment"], "left"
    ).withColumn("shard", shard)
    unpivot_expr = "stack(2, doc_id, segment, false, source_id, source_segment, true) AS (doc_id, segment, is_reference)"
    role = struct("segment", "shard", "is_reference")
    return (
        assigned_df.selectExpr("shard", unpivot_expr)
        .distinct()
        .groupBy("doc_id")
        .agg(collect_list(role).alias("roles"))
    )


def _extract_segments(
    texts: DataFrame, roles_df: DataFrame, min_words: int
) -> DataFrame:
    words = regexp_extract_all("text", lit(WORD_PATTERN), 0).alias("words")
    exploded_df = (
        texts.join(roles_df, "doc_id")
        .select("doc_id", words, "roles")
        .select("doc_id", "words", inline("roles"))
    )
    start = col("segment") * _SEGMENT
    passage = array_join(
        F.slice("words", (start + 1).cast("int"), _SEGMENT + min_words - 1), " "
    ).cast("binary")
    return exploded_df.select(
        "shard",
        "is_reference",
        "doc_id",
        start.alias("start"),
        passage.alias("passage"),
    )


def _build_reference_automaton(references: pa.Table) -> SuffixAutomaton:
    columns = references.select(["doc_id", "passage"]).sort_by("doc_id").to_pydict()
    return build_automaton(zip(columns["doc_id"], map(bytes.split, columns["passage"])))


def _serialize_automaton(references: pa.Table) -> pa.Table:
    return pa.table(
        {
            "shard": references["shard"][:1],
            "automaton": [pickle.dumps(tuple(_build_reference_automaton(references)))],
        }
    )


def _match_salted_group(group: pa.Table, min_words: int) -> pa.Table:
    automata = {
        group["shard"][0].as_py(): _build_reference_automaton(
            group.filter(group["is_host"])
        )
    }
    return pa.table(
        _find_matches(automata, group.filter(pc.invert(group["is_host"])), min_words)
    )


def _find_matches(
    automata: Mapping[int, SuffixAutomaton],
    queries: pa.Table | pa.RecordBatch,
    min_words: int,
) -> pa.RecordBatch:
    rows = zip(
        *queries.select(["shard", "doc_id", "start", "passage"]).to_pydict().values()
    )
    spans = [
        (doc_id, offset + start, offset + stop)
        for shard, doc_id, offset, passage in rows
        for start, stop in automata[shard].repeated_spans(
            passage.split(), doc_id, min_words
        )
    ]
    return pa.record_batch(
        list(np.array(spans, np.int64).reshape(-1, 3).T), ["doc_id", "start", "stop"]
    )


def _remove_spans_batch(texts: pa.Array, spans: pa.Array) -> pa.Array:
    with memory_returned():
        rows = [
            _remove_spans(text.as_py(), bounds.as_py())
            for text, bounds in zip(texts.cast(pa.large_binary()), spans)
        ]
        return pa.array(
            rows,
            pa.struct(
                {"text": pa.string(), "n_words": pa.int64(), "n_removed": pa.int64()}
            ),
        )


def _remove_spans(
    text: bytes | None, bounds: list[int] | None
) -> tuple[bytes | None, int, int]:
    """Remove the words in the given spans and their trailing whitespace. Return ``(text, n_words, n_removed)``."""
    if not bounds:
        return text, len((text or b"").split()), 0
    data = np.frombuffer(text, np.uint8)
    is_space = np.concatenate(([True], whitespace_mask(data)))
    starts = np.flatnonzero(is_space[:-1] & ~is_space[1:])
    keep_mask = np.ones(len(starts), bool)
    for start, stop in zip(bounds[::2], bounds[1::2]):
        keep_mask[start:stop] = False
    cleaned = (
        text[: starts[0]]
        + data[starts[0] :][
            np.repeat(keep_mask, np.diff(starts, append=len(data)))
        ].tobytes()
    )
    return (
        cleaned if keep_mask[-1] else cleaned.rstrip(),
        len(starts),
        int((~keep_mask).sum()),
    )
