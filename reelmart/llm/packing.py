"""Pack documents into training sequences of several allowed lengths, using variable-capacity best-fit bin packing."""

from __future__ import annotations

import math
from bisect import bisect_left, insort
from collections.abc import Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, least, lit, pmod, sequence, xxhash64

from reelmart.llm.corpus import build_corpus, broadcast_with_code, make_text_udf
from reelmart.llm.token_ids import DEFAULT_TOKENIZER, Encoder
from reelmart.storage.scratch import staged

# Training cost by sequence length: a fixed overhead, a per-token term and a quadratic attention term.
DEFAULT_COSTS = {
    length: 64 + length + length**2 / 65_536 for length in (512, 1024, 2048, 4096, 8192)
}

_PLACEMENT_SCHEMA = "doc_id long, token_start long, n_tokens long, sequence_id long, capacity long, position long"


def pack_documents(
    docs: DataFrame,
    costs: Mapping[int, float] = DEFAULT_COSTS,
    tokenizer: str = DEFAULT_TOKENIZER,
    group_pieces: int = 20_000,
) -> DataFrame:
    """Pack documents with :func:`pack_lengths`, counting each one's tokens plus an end-of-document token.

    A null or empty text takes one token. Rows with a null id are dropped, and duplicate ids are deduplicated by
    keeping the lexicographically greatest text.
    """
    encoder = broadcast_with_code(docs.sparkSession, Encoder(tokenizer))
    token_count_udf = make_text_udf(
        lambda texts: pa.array(encoder.value.count(texts) + 1), "long"
    )
    lengths = (
        build_corpus(docs)
        .texts()
        .select("doc_id", token_count_udf(col("text")).alias("n_tokens"))
    )
    return pack_lengths(lengths, costs, group_pieces)


def pack_lengths(
    lengths: DataFrame,
    costs: Mapping[int, float] = DEFAULT_COSTS,
    group_pieces: int = 20_000,
) -> DataFrame:
    """Assign rows of ``doc_id`` and ``n_tokens`` to sequences; ``costs`` maps each allowed length to its cost.

    A document is split only if it exceeds the maximum sequence length, into pieces of that length and a remainder.
    Returns one row per piece: ``doc_id``, its ``token_start`` in the document, ``n_tokens``, and the assigned
    ``sequence_id``, ``capacity`` and ``position``. Sequence ids are unique but not consecutive. Rows with a null
    value or no tokens are dropped, and empty input gives an empty result.

    Pieces are hash-partitioned into groups of about ``group_pieces`` that are packed independently. Each group gets
    the full distribution of lengths, so the overhead is about one partially filled sequence per group. Ties in
    length are broken by id, and the result does not depend on the input partitioning.
    """
    if not costs or min(costs) < 1:
        raise ValueError("give at least one sequence length, and only positive ones")
    max_length = max(costs)
    lengths = staged(
        lengths.select(col("doc_id").cast("long"), col("n_tokens").cast("long"))
    )
    starts = sequence(lit(0), col("n_tokens") - 1, lit(max_length))
    pieces = (
        lengths.dropna()
        .filter("n_tokens > 0")
        .select("doc_id", explode(starts).alias("token_start"), "n_tokens")
    )
    pieces = pieces.withColumn(
        "n_tokens", least(col("n_tokens") - col("token_start"), lit(max_length))
    )
    n_groups = max(1, math.ceil(pieces.count() / group_pieces))

    def pack_group(key: tuple, group: pa.Table) -> pa.Table:
        sort_keys = [
            ("n_tokens", "descending"),
            ("doc_id", "ascending"),
            ("token_start", "ascending"),
        ]
        group = group.drop_columns("group").sort_by(sort_keys)
        bins, positions, capacities = map(
            np.array, pack_best_fit(group["n_tokens"].to_pylist(), costs)
        )
        placement = {
            "sequence_id": bins * n_groups + key[0].as_py(),
            "capacity": capacities[bins],
            "position": positions,
        }
        return pa.table({name: group[name] for name in group.column_names} | placement)

    grouped = pieces.withColumn(
        "group", pmod(xxhash64("doc_id", "token_start"), lit(n_groups))
    )
    return grouped.groupBy("group").applyInArrow(pack_group, _PLACEMENT_SCHEMA)


def pack_best_fit(
    sizes: Sequence[int], costs: Mapping[int, float]
) -> tuple[list[int], list[int], list[int]]:
    """Pack items in the given order, returning each item's bin and position and each bin's final capacity.

    Each item goes to the open bin, of any capacity, where it leaves the least free space. If none fits, a new bin
    is opened at the capacity with the lowest cost per token, counting only the tokens that remain to fill it.
    Finally, each bin shrinks to the cheapest capacity that holds its contents.
    """

    def choose_capacity(min_length: int, n_tokens: int) -> int:
        return min(
            (cost / min(length, n_tokens), length)
            for length, cost in costs.items()
            if length >= min_length
        )[1]

    open_bins: list[tuple[int, int]] = []
    bins, positions, bin_loads = [], [], []
    remaining_tokens = sum(sizes)
    for size in sizes:
        best_fit_idx = bisect_left(open_bins, (size, 0))
        if best_fit_idx < len(open_bins):
            free_space, bin_id = open_bins.pop(best_fit_idx)
        else:
            free_space = choose_capacity(size, remaining_tokens)
            bin_id = len(bin_loads)
            bin_loads.append(0)
        bins.append(bin_id)
        positions.append(bin_loads[bin_id])
        bin_loads[bin_id] += size
        remaining_tokens -= size
        if free_space > size:
            insort(open_bins, (free_space - size, bin_id))
    return bins, positions, [choose_capacity(load, load) for load in bin_loads]
