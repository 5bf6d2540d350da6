"""Exact BM25 top-k search over a sharded inverted index.

Each task indexes the documents it reads, so building the index needs no shuffle. Scores use corpus-wide statistics,
so merging the per-shard top ``k`` gives the exact global top ``k``. Neither the queries nor the index need to fit
on one node: each search task runs one block of queries against a bounded number of shards, streaming them from
storage one at a time. Shards are never shuffled or sorted.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    arrays_zip,
    col,
    collect_list,
    count,
    desc,
    explode,
    inline,
    lit,
    log1p,
    monotonically_increasing_id,
    pmod,
    size,
    sort_array,
    struct,
    when,
)

from reelmart.llm.arrays import (
    from_list_array,
    lengths_to_offsets,
    parent_indices,
    pack,
    to_list_array,
    unpack,
    value_counts,
)
from reelmart.llm.block_max import BlockMaxSearch, PostingLists
from reelmart.llm.corpus import build_corpus, map_chunks, make_text_udf, workspace
from reelmart.llm.memory import memory_returned
from reelmart.llm.words import split_terms
from reelmart.operators.joins import skew_aware_join
from reelmart.operators.ranking import top_per_group
from reelmart.storage.scratch import checkpoint_dataframe, staged

_SHARD_SCHEMA = (
    "doc_ids array<long>, lengths array<long>, terms array<string>, holders array<int>, "
    "postings binary, frequencies binary"
)


class Bm25Index(NamedTuple):
    """An inverted index with one row per shard, which can be written and read like any other table.

    A shard's documents are sorted by descending length, so each block holds documents of similar length. ``holders``
    is each term's document frequency in the shard. Postings and term frequencies are packed in two binary columns.
    """

    shards: DataFrame

    def search(
        self,
        queries: DataFrame,
        k: int = 10,
        k1: float = 1.2,
        b: float = 0.75,
        block_terms: int = 1_000_000,
        shards_per_task: int = 16,
    ) -> DataFrame:
        """Return the top ``k`` documents, with ``rank`` and ``score``, for each query (``query_id``, ``text``).

        Each distinct query term counts once, with IDF weight ``ln(1 + (N - df + 0.5) / (df + 0.5))``. Scores are
        rounded to six decimals, and ties are broken by ascending ``doc_id``. Only documents that share a term with
        the query are returned, so a null or empty query yields no rows. Rows with the same id form one query, and
        rows with a null id are dropped. The last two arguments limit task size and do not affect the result.
        """
        if k < 1:
            raise ValueError("k is at least 1")
        spark = self.shards.sparkSession
        shard_length = aggregate(
            "lengths", lit(0).cast("long"), lambda acc, length: acc + length
        )
        num_shards, num_docs, total_length = self.shards.agg(
            count("*"), F.sum(size("lengths")), F.sum(shard_length)
        ).first()
        avg_doc_length = total_length / num_docs if total_length else 1.0

        def search_shards(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            searcher = None
            for batch in batches:
                for row in range(len(batch)):
                    with memory_returned():
                        searcher = searcher or _init_search(
                            batch["queries"][row].as_buffer(), k
                        )
                        searcher.visit(
                            _load_posting_lists(
                                batch[row : row + 1], k1, b, avg_doc_length
                            )
                        )
            if searcher:
                yield pa.record_batch(
                    list(searcher.results()), ["query_id", "doc_id", "score"]
                )

        with workspace(spark) as stage:
            terms = make_text_udf(_distinct_terms, "array<string>")(col("text"))
            valid_queries = queries.filter(col("query_id").isNotNull())
            query_terms = stage(
                valid_queries.select(
                    col("query_id").cast("long"), explode(terms).alias("term")
                ).distinct()
            )
            num_blocks = max(1, math.ceil(query_terms.count() / block_terms))
            partitioned = self._weighted(query_terms, num_docs or 0).repartitionById(
                num_blocks, pmod(F.hash("query_id"), lit(num_blocks))
            )
            # Checkpointing preserves the partitioning, so each cross join task below gets a single query block.
            query_blocks = checkpoint_dataframe(
                partitioned.mapInArrow(_serialize_queries, "queries binary")
            )

            num_groups = max(
                math.ceil(spark.sparkContext.defaultParallelism / num_blocks),
                math.ceil(num_shards / shards_per_task),
            )
            joined = self.shards.coalesce(num_groups).crossJoin(
                query_blocks.hint("shuffle_replicate_nl")
            )
            is_first_in_partition = monotonically_increasing_id() % 2**33 == 0
            task_inputs = joined.withColumn(
                "queries", when(is_first_in_partition, col("queries"))
            )
            hits = task_inputs.mapInArrow(
                search_shards, "query_id long, doc_id long, score double"
            )
            top_hits = top_per_group(hits, ["query_id"], [desc("score"), "doc_id"], k)
            return staged(
                top_hits.select(
                    "query_id", col("place").alias("rank"), "doc_id", "score"
                )
            )

    def _weighted(self, query_terms: DataFrame, num_docs: int) -> DataFrame:
        """Return each query's terms that occur in the corpus, with IDF weights computed across all shards."""
        shard_doc_freqs = self.shards.select(
            inline(arrays_zip("terms", "holders"))
        ).toDF("term", "holders")
        doc_freq = F.sum("holders")
        idf = shard_doc_freqs.groupBy("term").agg(
            log1p((num_docs - doc_freq + 0.5) / (doc_freq + 0.5)).alias("weight")
        )
        term_weights = sort_array(collect_list(struct("term", "weight"))).alias("pairs")
        per_query = (
            skew_aware_join(query_terms, idf, ["term"])
            .groupBy("query_id")
            .agg(term_weights)
        )
        return per_query.selectExpr(
            "query_id", "pairs.term AS terms", "pairs.weight AS weights"
        )


def build_index(docs: DataFrame, shard_bytes: int = 6 * 1024**2) -> Bm25Index:
    """Index each full text by its lowercased alphanumeric tokens, in shards of about ``shard_bytes``.

    A null or empty text counts as a document without terms. Rows with a null id are dropped, and duplicate ids are
    deduplicated by keeping the maximum text. Searching an empty index returns no rows.
    """
    with workspace(docs.sparkSession):
        return Bm25Index(
            staged(
                map_chunks(
                    build_corpus(docs).texts(), _build_shard, _SHARD_SCHEMA, shard_bytes
                )
            )
        )


def _build_shard(chunk: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    terms = split_terms(chunk["text"])
    doc_order = np.argsort(-terms.counts, kind="stable")
    keys, term_freqs = value_counts(
        terms.codes << 32 | np.repeat(np.argsort(doc_order), terms.counts)
    )
    list_cols = {
        "doc_ids": chunk["doc_id"].take(doc_order),
        "lengths": terms.counts[doc_order],
        "terms": terms.vocabulary.cast(pa.string()),
        "holders": np.bincount(keys >> 32).astype(np.int32),
    }
    packed = {
        "postings": [pack(keys.astype(np.uint32))],
        "frequencies": [pack(term_freqs.astype(np.uint32))],
    }
    yield pa.record_batch(
        {
            name: to_list_array(values, [0, len(values)])
            for name, values in list_cols.items()
        }
        | packed
    )


def _load_posting_lists(
    shard: pa.RecordBatch, k1: float, b: float, avg_doc_length: float
) -> PostingLists:
    doc_indices, term_freqs = (
        unpack(shard[name][0].as_py(), np.uint32)
        for name in ("postings", "frequencies")
    )
    doc_ids, doc_lengths, doc_freqs = (
        shard[name].flatten().to_numpy() for name in ("doc_ids", "lengths", "holders")
    )
    impacts = (
        term_freqs
        * (k1 + 1)
        / (term_freqs + (k1 * (1 - b + b * doc_lengths / avg_doc_length))[doc_indices])
    )
    return PostingLists(
        doc_ids,
        shard["terms"].flatten(),
        lengths_to_offsets(doc_freqs),
        doc_indices,
        impacts,
    )


def _serialize_queries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Serialize a partition's queries into one binary value holding a compressed Arrow IPC stream."""
    if queries := list(batches):
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(
            sink, queries[0].schema, options=pa.ipc.IpcWriteOptions(compression="zstd")
        ) as stream:
            stream.write_batch(pa.concat_batches(queries))
        yield pa.record_batch({"queries": [sink.getvalue().to_pybytes()]})


def _init_search(query_block: pa.Buffer, k: int) -> BlockMaxSearch:
    queries = pa.ipc.open_stream(query_block).read_next_batch()
    weights, offsets = from_list_array(queries["weights"])
    return BlockMaxSearch(
        queries["query_id"].to_numpy(), queries["terms"].flatten(), weights, offsets, k
    )


def _distinct_terms(texts: pa.Array) -> pa.Array:
    terms = split_terms(texts)
    keys, _ = value_counts(parent_indices(terms.counts) << 32 | terms.codes)
    offsets = np.searchsorted(keys, np.arange(len(texts) + 1) << 32)
    return to_list_array(
        terms.vocabulary.take(keys & 0xFFFFFFFF).cast(pa.string()), offsets
    )
