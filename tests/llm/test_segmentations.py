"""Tests for SentencePiece segmentation sampling, checked against exhaustive enumeration."""

import math
from collections import Counter

import pytest
from sentencepiece import SentencePieceProcessor

from reelmart.llm.piece_lattice import DEFAULT_PIECE_MODEL, PieceModel
from reelmart.llm.queries import sampled_segmentations
from reelmart.llm.segmentations import decode_pieces, sample_segmentations
from reelmart.llm.token_ids import tokenizer_path
from tests.comparison import assert_rows_equal
from tests.llm.corpora import deduplicate_by_id, documents, make_edge_case_rows


@pytest.fixture(scope="module")
def pieces():
    return SentencePieceProcessor(model_file=str(tokenizer_path(DEFAULT_PIECE_MODEL)))


def enumerate_segmentations(processor, text, alpha):
    """Map every segmentation of a short ASCII text to its probability."""

    def segment(suffix):
        splits = [
            (processor.piece_to_id(suffix[:size]), suffix[size:])
            for size in range(1, len(suffix) + 1)
        ]
        return (
            [
                (piece_id, *tail)
                for piece_id, rest in splits
                if piece_id
                for tail in segment(rest)
            ]
            if suffix
            else [()]
        )

    log_probs = PieceModel().log_probs
    weights = {
        ids: math.exp(alpha * log_probs[list(ids)].sum())
        for ids in segment(f" {text}".replace(" ", "▁"))
    }
    return {ids: weight / sum(weights.values()) for ids, weight in weights.items()}


def test_large_k_returns_every_segmentation_once(spark, pieces):
    expected = enumerate_segmentations(pieces, "on it", 0.3)
    actual = sample_segmentations(
        documents(spark, [(1, "on it")]), k=30, alpha=0.3
    ).collect()
    assert [row.rank for row in actual] == list(range(1, len(expected) + 1))
    assert {tuple(row.ids): math.exp(row.log_prob) for row in actual} == pytest.approx(
        expected
    )
    assert [row.perturbed for row in actual] == sorted(
        (row.perturbed for row in actual), reverse=True
    )
    assert {row.log_inclusion for row in actual} == {0}


def test_frequencies_match_sampling_without_replacement(spark, pieces):
    num_docs = 20_000
    probs = enumerate_segmentations(pieces, "other on", 0.2)
    samples = sample_segmentations(
        documents(spark, [(n, "other on") for n in range(num_docs)]), k=3, alpha=0.2
    ).collect()
    counts = Counter((row.rank, tuple(row.ids)) for row in samples)
    weighted_counts = Counter()
    for row in samples:
        weighted_counts[tuple(row.ids)] += math.exp(row.log_prob - row.log_inclusion)
    for ids, p_first in probs.items():
        p_second = sum(
            p_other * p_first / (1 - p_other)
            for other_ids, p_other in probs.items()
            if other_ids != ids
        )
        for observed, p_expected in [
            (counts[1, ids], p_first),
            (counts[2, ids], p_second),
            (weighted_counts[ids], p_first),
        ]:
            assert (
                abs(observed - num_docs * p_expected)
                < 5 * math.sqrt(num_docs * p_expected) + 3
            )


def test_edge_case_texts_round_trip_regardless_of_partitioning(spark, pieces):
    texts = deduplicate_by_id(make_edge_case_rows())
    samples_df = sample_segmentations(documents(spark, texts.items()))
    actual = decode_pieces(samples_df).collect()
    assert all(
        row.restores_text
        and row.text == pieces.decode(row.ids) == (texts[row.doc_id] or "")
        for row in actual
    )
    assert len({(row.doc_id, *row.ids) for row in actual}) == len(actual)
    assert [
        (row.ids, row.log_inclusion) for row in actual if not texts[row.doc_id]
    ] == [([], 0)] * 2
    assert_rows_equal(
        samples_df, sample_segmentations(documents(spark, texts.items(), partitions=1))
    )


def test_sampling_is_deterministic_per_seed_and_doc_id(spark):
    docs_df = documents(
        spark,
        [(doc_id, "another rather long sentence " * 20) for doc_id in (1, 1, 2, None)],
    )
    samples = [
        row
        for seed in (0, 1)
        for row in sample_segmentations(docs_df, k=1, seed=seed).collect()
    ]
    assert len(samples) == 8 and len({tuple(row.ids) for row in samples}) == 6
    assert sample_segmentations(documents(spark, [])).collect() == []


def test_decode_handles_null_special_and_invalid_ids(spark, pieces):
    rows = [
        (None,),
        ([],),
        ([1, *pieces.encode("a b"), None, 2, -5, 10**6],),
        ([pieces.piece_to_id("<0xFF>")],),
    ]
    decoded_df = decode_pieces(
        spark.createDataFrame(rows, "ids array<int>").coalesce(1)
    )
    assert [row.text for row in decoded_df.collect()] == ["", "", "a b", "�"]


def test_all_sample_documents_round_trip(spark, sample_dir):
    actual = (
        sampled_segmentations(spark, sample_dir)
        .selectExpr("count_if(rank = 1)", "every(restores_text)")
        .first()
    )
    assert tuple(actual) == (
        spark.read.parquet(f"{sample_dir}/documents.parquet").count(),
        True,
    )
