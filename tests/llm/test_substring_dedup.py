"""Tests for suffix automata and substring deduplication, checked against brute force."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from reelmart.llm import substring_dedup
from reelmart.llm.queries import repeated_span_removal
from reelmart.llm.substring_dedup import remove_repeated_spans
from reelmart.llm.suffix_automaton import build_automaton
from tests.llm.corpora import (
    assert_matches_statement,
    deduplicate_by_id,
    documents,
    replace_random_words,
    make_edge_case_rows,
    generate_text,
)

TEXT_STRATEGY = st.text("ab", max_size=14)


def get_retained_words(texts, min_words):
    seen, retained = set(), {}
    for doc_id, text in texts.items():
        words = (text or "").encode().split()
        windows = [
            tuple(words[i : i + min_words]) for i in range(len(words) - min_words + 1)
        ]
        removed_positions = {
            i + offset
            for i, window in enumerate(windows)
            if window in seen
            for offset in range(min_words)
        }
        retained[doc_id] = (
            [word for i, word in enumerate(words) if i not in removed_positions],
            len(words),
            len(removed_positions),
        )
        seen.update(windows)
    return retained


@settings(max_examples=300, deadline=None, database=None)
@given(st.lists(TEXT_STRATEGY, max_size=4), TEXT_STRATEGY, st.integers(0, 4))
def test_matching_statistics_count_only_earlier_documents(passages, query, doc_id):
    def longest_match_length(stop):
        return max(
            n
            for n in range(stop + 1)
            if n == 0 or any(query[stop - n : stop] in p for p in passages[:doc_id])
        )

    actual = build_automaton(enumerate(passages)).matching_statistics(query, doc_id)
    assert actual == [longest_match_length(stop) for stop in range(1, len(query) + 1)]


@pytest.mark.parametrize(
    "min_words, shard_segments, broadcast_shards",
    [(13, 500, 2), (13, 4, 0), (5, 10, 1)],
)
def test_span_removal_matches_brute_force(
    spark, as_if_large, monkeypatch, min_words, shard_segments, broadcast_shards
):
    monkeypatch.setattr(substring_dedup, "_TEXT_BYTES_PER_BUCKET", 60_000)
    monkeypatch.setattr(substring_dedup, "_WINDOWS_IN_MEMORY", 1_000)
    monkeypatch.setattr(substring_dedup, "_READERS_PER_TASK", 10)
    passage = generate_text(1, 300)
    twelve_words = generate_text(2, 12)
    thirteen_words = generate_text(3, 13)
    texts = [
        f"{generate_text(seed, seed * 7)}\n{replace_random_words(passage, seed, seed % 4)}"
        for seed in range(10, 40)
    ]
    texts += [
        f"a {twelve_words} b",
        f"c {twelve_words} d",
        thirteen_words,
        thirteen_words.upper(),
        f"{generate_text(4, 20)} {generate_text(4, 20)}",
    ]
    rows = make_edge_case_rows(
        [
            *texts,
            passage,
            "ha " * 13,
            thirteen_words.replace(" ", "\t\n"),
            generate_text(99, 1_000),
        ]
    )
    actual = remove_repeated_spans(
        documents(spark, rows), min_words, shard_segments, broadcast_shards
    ).collect()
    expected = get_retained_words(deduplicate_by_id(rows), min_words)
    assert len(actual) == len(expected)
    assert {
        row.doc_id: ((row.text or "").encode().split(), row.n_words, row.n_removed)
        for row in actual
    } == expected
    assert all(
        row.text == deduplicate_by_id(rows)[row.doc_id]
        for row in actual
        if not row.n_removed
    )
    assert {(row.spans, row.result, row["a.b"]) for row in actual} == {("extra",) * 3}


def test_preserves_whitespace_in_retained_text(spark):
    rows = [(1, "a b c"), (2, " x\n\na  b\tc y  z\n"), (3, "v a b c\n"), (4, "a b c")]
    actual = (
        remove_repeated_spans(documents(spark, rows), min_words=3)
        .select("doc_id", "text")
        .collect()
    )
    assert dict(actual) == {1: "a b c", 2: " x\n\ny  z\n", 3: "v", 4: ""}


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_spans(documents(spark, [])).collect() == []


def test_matches_reference_sql_on_sample_data(spark, sample_dir):
    assert_matches_statement(
        repeated_span_removal(spark, sample_dir), "words_kept_after_dedup", sample_dir
    )
