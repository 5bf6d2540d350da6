"""Tests for BM25 search with block-max pruning, checked against brute-force scoring."""

import math
from collections import Counter

import numpy as np
import pyarrow as pa
import regex

from reelmart.llm.block_max import BlockMaxSearch, PostingLists
from reelmart.llm.bm25 import build_index
from reelmart.llm.queries import best_matching_documents
from tests.comparison import assert_rows_equal
from tests.llm.corpora import (
    assert_matches_statement,
    deduplicate_by_id,
    documents,
    make_edge_case_rows,
    generate_text,
)
from tests.traffic import measure_shuffle_write_bytes


def count_terms(text):
    return Counter(regex.findall(r"[\p{L}\p{M}\p{N}]+", (text or "").lower()))


def brute_force_bm25(texts, queries, k, k1, b):
    term_freqs = {doc_id: count_terms(text) for doc_id, text in texts.items()}
    doc_freqs = Counter(term for tf in term_freqs.values() for term in tf)
    avg_doc_length = sum(tf.total() for tf in term_freqs.values()) / len(term_freqs)
    idf = {
        term: math.log1p((len(term_freqs) - n + 0.5) / (n + 0.5))
        for term, n in doc_freqs.items()
    }
    for query_id, text in queries.items():
        scores = []
        for doc_id, tf in term_freqs.items():
            length_norm = k1 * (1 - b + b * tf.total() / avg_doc_length)
            if matched_terms := count_terms(text).keys() & tf.keys():
                score = sum(
                    idf[term] * tf[term] * (k1 + 1) / (tf[term] + length_norm)
                    for term in matched_terms
                )
                scores.append((-round(score, 6), doc_id))
        yield from (
            (query_id, rank, doc_id, -score)
            for rank, (score, doc_id) in enumerate(sorted(scores)[:k], 1)
        )


def test_top_k_with_ties_matches_brute_force_across_shards_and_blocks(
    spark, as_if_large
):
    rows = make_edge_case_rows(
        [generate_text(seed % 150, 5 + seed % 150) for seed in range(600)]
    )
    queries = dict(
        enumerate(
            [
                "w1",
                "w2 W3, w40 w2",
                generate_text(7, 12),
                generate_text(500, 300),
                "ÄRGER",
                "absent",
                "",
                None,
            ],
            1,
        )
    )
    queries_df = documents(
        spark, [*queries.items(), (1, "w1"), (None, "w1")]
    ).withColumnRenamed("doc_id", "query_id")
    index = build_index(documents(spark, rows), shard_bytes=30_000)
    result_df = index.search(
        queries_df, k=6, k1=0.9, b=0.4, block_terms=100, shards_per_task=2
    )
    assert_rows_equal(
        result_df,
        brute_force_bm25(deduplicate_by_id(rows), queries, k=6, k1=0.9, b=0.4),
    )


def test_multiple_query_blocks_do_not_shuffle_index_copies(spark):
    index = build_index(
        documents(spark, [(seed, generate_text(seed, 200)) for seed in range(1_000)])
    )
    queries_df = documents(
        spark, [(seed, generate_text(seed, 10)) for seed in range(12)]
    ).withColumnRenamed("doc_id", "query_id")
    single_block_bytes = measure_shuffle_write_bytes(
        spark, lambda: index.search(queries_df, k=1)
    )
    assert (
        measure_shuffle_write_bytes(
            spark, lambda: index.search(queries_df, k=1, block_terms=12)
        )
        < 1.5 * single_block_bytes
    )


def test_prunes_blocks_below_top_k_threshold():
    doc_indices = np.arange(1_600)
    shard = PostingLists(
        doc_indices,
        pa.array(["w"]),
        np.array([0, len(doc_indices)]),
        doc_indices,
        1 / (1 + doc_indices),
    )
    search = BlockMaxSearch(
        np.array([0]), pa.array(["w"]), np.ones(1), np.array([0, 1]), k=3
    )
    search.visit(shard)
    assert search.results()[1].tolist() == [0, 1, 2]
    assert (search.blocks_scored, search.blocks_seen) == (1, 100)


def test_search_handles_no_documents_terms_or_queries(spark):
    queries_df = documents(spark, [(1, "word")]).withColumnRenamed("doc_id", "query_id")
    assert build_index(documents(spark, [])).search(queries_df).collect() == []
    index = build_index(
        documents(spark, [(1, None), (2, "..."), (3, "word")]), shard_bytes=1
    )
    assert [row.doc_id for row in index.search(queries_df).collect()] == [3]
    assert index.search(queries_df.limit(0)).collect() == []


def test_matches_reference_sql_on_sample_data(spark, sample_dir):
    assert_matches_statement(
        best_matching_documents(spark, sample_dir), "best_bm25_matches", sample_dir
    )
