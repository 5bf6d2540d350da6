"""Tests for variable-capacity best-fit sequence packing."""

import random
from collections import Counter, defaultdict

import pyarrow as pa

from reelmart.llm.packing import (
    DEFAULT_COSTS,
    pack_best_fit,
    pack_documents,
    pack_lengths,
)
from reelmart.llm.queries import packed_sequences
from reelmart.llm.token_ids import Encoder
from tests.comparison import assert_rows_equal
from tests.llm.corpora import (
    deduplicate_by_id,
    read_column_by_id,
    documents,
    make_edge_case_rows,
)

COSTS = {4: 6, 10: 10, 20: 24}


def validate_packing(chunks, lengths, costs):
    """Assert that every token is packed exactly once and each sequence uses the cheapest capacity that fits.

    Return the fraction of total capacity used.
    """
    packed_tokens = Counter()
    sequences = defaultdict(list)
    for chunk in sorted(chunks):
        assert (
            chunk.token_start == packed_tokens[chunk.doc_id]
            and chunk.token_start % max(costs) == 0
        )
        packed_tokens[chunk.doc_id] += chunk.n_tokens
        sequences[chunk.sequence_id].append(chunk)
    assert packed_tokens == lengths
    for sequence in sequences.values():
        used_tokens = 0
        for chunk in sorted(sequence, key=lambda chunk: chunk.position):
            assert chunk.position == used_tokens
            used_tokens += chunk.n_tokens
        assert {chunk.capacity for chunk in sequence} == {
            min((n for n in costs if n >= used_tokens), key=costs.get)
        }
    return packed_tokens.total() / sum(
        sequence[0].capacity for sequence in sequences.values()
    )


def token_counts(texts):
    return dict(zip(texts, Encoder().count(pa.array(texts.values(), pa.string())) + 1))


def test_assigns_items_to_best_fitting_bin_across_capacities():
    assert pack_best_fit([15, 7, 6, 4, 3], COSTS) == (
        [0, 1, 2, 2, 1],
        [0, 0, 0, 6, 7],
        [20, 10, 10],
    )


def test_bins_open_at_lowest_cost_per_token_and_shrink_after_packing():
    assert pack_best_fit([4] * 5, COSTS) == (
        [0, 0, 1, 1, 2],
        [0, 4, 0, 4, 0],
        [10, 10, 4],
    )
    assert pack_best_fit([6, 6, 6], {6: 7, 10: 10})[2] == [6, 6, 6]


def test_packing_is_independent_of_partitioning(spark, as_if_large):
    lengths = dict(enumerate(random.Random(0).choices(range(1, 46), k=500)))
    rows = [*lengths.items(), (500, 0), (501, None), (None, 3)]
    lengths_df = spark.createDataFrame(rows, "doc_id long, n_tokens long").coalesce(1)
    chunks = pack_lengths(lengths_df, COSTS, group_pieces=200).collect()
    assert validate_packing(chunks, lengths, COSTS) > 0.95
    assert_rows_equal(
        pack_lengths(lengths_df.repartition(3), COSTS, group_pieces=200), chunks
    )


def test_handles_edge_case_rows_and_empty_input(spark):
    rows = make_edge_case_rows()
    validate_packing(
        pack_documents(documents(spark, rows)).collect(),
        token_counts(deduplicate_by_id(rows)),
        DEFAULT_COSTS,
    )
    assert pack_documents(documents(spark, [])).collect() == []


def test_padding_is_under_one_percent_on_sample_data(spark, sample_dir):
    lengths = token_counts(read_column_by_id(sample_dir, "documents", "text"))
    assert (
        validate_packing(
            packed_sequences(spark, sample_dir).collect(), lengths, DEFAULT_COSTS
        )
        > 0.99
    )
