"""Tests for the skip index, connected components and Jaccard similarity join, checked against brute force."""

import random
from fractions import Fraction

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from reelmart.llm import shingles
from reelmart.llm.arrays import lengths_to_offsets
from reelmart.llm.components import find_connected_components
from reelmart.llm.jaccard_join import drop_near_duplicates, jaccard_join
from reelmart.llm.queries import near_duplicate_groups
from reelmart.llm.skip_index import Sets, SkipIndex
from reelmart.storage.scratch import staged
from tests.comparison import assert_rows_equal
from tests.llm.corpora import (
    assert_matches_statement,
    deduplicate_by_id,
    documents,
    replace_random_words,
    make_edge_case_rows,
    generate_text,
)

# Each set is a pair: its explicit tokens and a count of additional tokens unique to that set.
SETS_STRATEGY = st.lists(
    st.tuples(st.sets(st.integers(0, 11), min_size=1), st.integers(0, 1)),
    min_size=1,
    max_size=12,
)


def build_sets(specs):
    tokens = np.array([token for token_set, _ in specs for token in sorted(token_set)])
    return Sets(
        tokens,
        lengths_to_offsets([len(token_set) for token_set, _ in specs]),
        np.array([len(s) + n for s, n in specs]),
    )


def brute_force_jaccard_groups(texts):
    shingle_sets = {}
    for doc_id, text in texts.items():
        words = (text or "").encode().lower().split()
        shingle_sets[doc_id] = {
            tuple(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words)))
        }
    neighbors = {
        doc_id: [
            other_id
            for other_id, right in shingle_sets.items()
            if left and 5 * len(left & right) >= 4 * len(left | right)
        ]
        for doc_id, left in shingle_sets.items()
    }
    groups = {doc_id: doc_id for doc_id in shingle_sets}
    for _ in shingle_sets:
        groups = {
            doc_id: min(map(groups.get, neighbors[doc_id]), default=doc_id)
            for doc_id in shingle_sets
        }
    return [
        (
            doc_id,
            len(shingle_set),
            groups[doc_id],
            len(neighbors[doc_id]) - bool(shingle_set),
        )
        for doc_id, shingle_set in shingle_sets.items()
    ]


@pytest.fixture(scope="module")
def rows():
    base_text = generate_text(1, 120)
    edit_chain = [generate_text(2, 100)]
    for seed in range(12):
        edit_chain.append(replace_random_words(edit_chain[-1], seed, 2))
    texts = (
        [replace_random_words(base_text, seed, seed % 5) for seed in range(45)]
        + edit_chain
        + [generate_text(3, 40)] * 4
    )
    # Texts that differ only by suffix: the first three connect only via the unsuffixed text; the last three do not connect.
    texts += [f"{generate_text(4, 24)} x{n} y z w" for n in range(3)] + [
        generate_text(4, 24)
    ]
    texts += [f"{generate_text(5, 24)} x{n} y z w" for n in range(3)]
    texts += [
        "a b c d e f g h",
        "A B C D E F G H i",
        "p q r s t u v",
        "p q r s t u v w",
        "ärger",
        "Ärger",
    ]
    random.Random(0).shuffle(texts)
    return make_edge_case_rows(texts)


@settings(max_examples=300, deadline=None, database=None)
@given(
    SETS_STRATEGY,
    SETS_STRATEGY,
    st.sampled_from([Fraction(1, 3), Fraction(3, 5), Fraction(4, 5), Fraction(1)]),
)
def test_skip_index_matches_brute_force(indexed_sets, query_sets, threshold):
    def is_similar(left, right):
        return len(left[0] & right[0]) >= threshold * (
            len(left[0] | right[0]) + left[1] + right[1]
        )

    actual = {
        row: list(matches)
        for row, matches in SkipIndex(build_sets(indexed_sets), threshold).answers(
            build_sets(query_sets)
        )
    }
    assert actual == {
        row: [i for i, s in enumerate(indexed_sets) if is_similar(query, s)]
        for row, query in enumerate(query_sets)
    }


def test_similar_sets_share_one_lookup():
    similar_sets = build_sets(
        [(set(range(100)) - {n} | {100 + n // 2}, 0) for n in range(50)]
    )
    index = SkipIndex(similar_sets, Fraction(4, 5))
    assert [len(matches) for _, matches in index.answers(similar_sets)] == [50] * 50
    assert index.lookups == 1


def test_finds_connected_components_of_shuffled_chain(spark):
    nodes = random.Random(0).sample(range(20), 20)
    edges_df = spark.createDataFrame(
        [*zip(nodes, nodes[1:]), (30, 31), (40, 40)], "a long, b long"
    ).coalesce(2)
    assert dict(find_connected_components(edges_df, staged).collect()) == dict.fromkeys(
        range(1, 20), 0
    ) | {31: 30}


@pytest.mark.parametrize("count_links", [True, False])
def test_groups_match_brute_force_across_cells(
    spark, as_if_large, monkeypatch, rows, count_links
):
    monkeypatch.setattr(shingles, "_TEXT_BYTES_PER_BUCKET", 60_000)
    result_df = jaccard_join(
        documents(spark, rows), count_links=count_links, cell_tokens=400
    )
    assert_rows_equal(
        result_df,
        [
            row[: 3 + count_links]
            for row in brute_force_jaccard_groups(deduplicate_by_id(rows))
        ],
    )


def test_drop_near_duplicates_keeps_lowest_id_per_group_and_all_columns(spark, rows):
    docs_df = documents(spark, rows)
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert sorted(row.doc_id for row in deduplicated_df.collect()) == sorted(
        {row[2] for row in brute_force_jaccard_groups(deduplicate_by_id(rows))}
    )


def test_empty_input_returns_no_rows(spark):
    assert jaccard_join(documents(spark, [])).collect() == []


def test_matches_reference_sql_on_sample_data(spark, sample_dir):
    assert_matches_statement(
        near_duplicate_groups(spark, sample_dir), "near_duplicate_groups", sample_dir
    )
