"""Exact Jaccard similarity self-join on word shingles, with connected components over the matches.

Documents whose shingle sets compare identically to all others (exact duplicates, or duplicates with unique
additions) are collapsed into one weighted set. The sets are partitioned into *cells* of bounded size, with
near-duplicates co-located, and each cell is indexed by a ``SkipIndex``. Sets probe another cell only if a shared
prefix token makes a match possible. Each cell emits a spanning forest and match counts, never the full list of pairs.
"""

from __future__ import annotations

import math
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    explode,
    expr,
    floor,
    lit,
    pmod,
    size,
    struct,
    xxhash64,
)

from reelmart.llm.arrays import from_list_array, run_offsets
from reelmart.llm.components import find_connected_components
from reelmart.llm.corpus import Corpus, Stage, build_corpus, workspace
from reelmart.llm.exchange import group_by_salted_key
from reelmart.llm.shingles import build_ordered_shingle_sets
from reelmart.llm.skip_index import Sets, SkipIndex
from reelmart.operators.joins import skew_aware_join
from reelmart.storage.scratch import staged

_SETS_PER_LOOKUP = 128
_PROBE_CELLS_PER_TASK = 4


def jaccard_join(
    docs: DataFrame,
    threshold: float = 0.8,
    shingle_words: int = 5,
    count_links: bool = True,
    cell_tokens: int = 300_000,
) -> DataFrame:
    """Match documents whose shingle sets have a Jaccard similarity of at least ``threshold``.

    Returns one row per document with ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id in its connected
    component) and, with ``count_links``, ``n_links`` (the number of other documents it matches). Counting requires
    comparing all distinct texts in a component, in tasks of bounded size. Without counting, sets already known to
    be connected are not compared, so a huge cluster of near-duplicates takes linear time.

    Text is split into words on ASCII whitespace, with A to Z lowercased. A text with fewer than ``shingle_words``
    words is one shingle; a null text or one without words has no shingles and matches nothing. Rows with a null id
    are dropped, and duplicate ids keep their greatest text. ``cell_tokens`` bounds memory without changing the result.
    """
    return _run_similarity_join(
        build_corpus(docs), threshold, shingle_words, count_links, cell_tokens
    )


def drop_near_duplicates(
    docs: DataFrame,
    threshold: float = 0.8,
    shingle_words: int = 5,
    cell_tokens: int = 300_000,
) -> DataFrame:
    """Keep only the document with the smallest id in each component found by :func:`jaccard_join`."""
    corpus = build_corpus(docs)
    components = _run_similarity_join(
        corpus, threshold, shingle_words, False, cell_tokens
    )
    duplicates = components.filter("component_id < doc_id")
    return corpus.docs.join(
        duplicates, corpus.docs["doc_id"] == duplicates["doc_id"], "left_anti"
    )


def _run_similarity_join(
    corpus: Corpus,
    min_similarity: float,
    shingle_words: int,
    count_links: bool,
    cell_tokens: int,
) -> DataFrame:
    if not 0 < min_similarity <= 1 or shingle_words < 1:
        raise ValueError(
            "the threshold lies above 0 and up to 1, and a shingle has at least one word"
        )
    threshold = Fraction(min_similarity).limit_denominator(10_000)
    with workspace(corpus.docs.sparkSession) as stage:
        documents = stage(build_ordered_shingle_sets(corpus, shingle_words, threshold))
        sets = stage(
            _assign_cells(documents.filter("digest IS NOT NULL"), cell_tokens, stage)
        )

        def find_matches(probes: DataFrame, self_join: bool) -> DataFrame:
            columns = ["doc_id", "size", "weight", "anchor", "tokens"]
            build_df = sets.select("cell", *columns)
            probe_df = probes.select(col("host").alias("cell"), *columns)
            groups = group_by_salted_key(
                build_df,
                probe_df,
                "cell",
                size("tokens"),
                _PROBE_CELLS_PER_TASK * cell_tokens,
            )
            schema = "doc_id long, linked_id long, n_links long"
            return stage(
                groups.applyInArrow(
                    lambda group: _compare_salted_group(group, threshold, self_join),
                    schema,
                )
            )

        if count_links:
            matches = find_matches(
                _build_cross_cell_probes(
                    sets.withColumn("party", col("anchor")), threshold, False, stage
                ),
                True,
            )
            roots = find_connected_components(
                matches.select("doc_id", "linked_id"), stage
            )
        else:
            # Probing parent cells connects nearly all of a large component, so the second pass shuffles only what it missed.
            matches = find_matches(
                sets.filter("parent != cell").withColumnRenamed("parent", "host"), True
            )
            roots = find_connected_components(
                matches.select("doc_id", "linked_id"), stage
            )
            remaining_probes = _build_cross_cell_probes(
                _with_root(sets, roots, "party"), threshold, True, stage
            )
            if not remaining_probes.isEmpty():
                roots = find_connected_components(
                    find_matches(remaining_probes, False)
                    .select("doc_id", "linked_id")
                    .union(roots),
                    stage,
                )
        result = _build_document_results(
            documents, stage(_aggregate_set_links(sets, matches, roots))
        )
        return staged(result if count_links else result.drop("n_links"))


def _aggregate_set_links(
    sets: DataFrame, matches: DataFrame, roots: DataFrame
) -> DataFrame:
    """Return ``digest``, ``root`` and ``n_links`` for each set whose documents have at least one match."""
    members = roots.select(explode(array("node", "root")).alias("doc_id"), "root")
    grouped = (
        matches.select("doc_id", "n_links")
        .unionByName(members, allowMissingColumns=True)
        .groupBy("doc_id")
    )
    link_stats = grouped.agg(
        coalesce(F.min("root"), "doc_id").alias("root"),
        F.sum("n_links").alias("n_links"),
    )
    return sets.join(link_stats, "doc_id").select("digest", "root", "n_links")


def _build_document_results(documents: DataFrame, linked_sets: DataFrame) -> DataFrame:
    doc_sizes = documents.select("doc_id", col("size").alias("n_shingles"), "digest")
    joined = skew_aware_join(
        doc_sizes.filter("digest IS NOT NULL"), linked_sets, ["digest"], "left"
    )
    return joined.unionByName(
        doc_sizes.filter("digest IS NULL"), allowMissingColumns=True
    ).select(
        "doc_id",
        "n_shingles",
        coalesce("root", "doc_id").alias("component_id"),
        coalesce("n_links", lit(0)).alias("n_links"),
    )


def _assign_cells(documents: DataFrame, cell_tokens: int, stage: Stage) -> DataFrame:
    """Deduplicate sets into weighted rows and assign each a ``cell``. An anchor's cells form a tree via ``parent``."""
    min_doc_id = F.min("doc_id").alias("doc_id")
    distinct_sets = stage(
        documents.groupBy("digest", "anchor", "size").agg(
            min_doc_id, count("*").alias("weight")
        )
    )
    cores = documents.sparkSession.sparkContext.defaultParallelism
    num_cells = max(
        cores,
        math.ceil((distinct_sets.agg(F.sum("size")).first()[0] or 0) / cell_tokens),
    )
    # Small enough to broadcast: fewer than num_cells anchors can exceed a cell's capacity.
    hot_anchors = (
        distinct_sets.groupBy("anchor")
        .agg(ceil(F.sum("size") / cell_tokens).alias("parts"))
        .filter("parts > 1")
    )
    sets = documents.join(distinct_sets.select("doc_id", "weight"), "doc_id").join(
        broadcast(hot_anchors), "anchor", "left"
    )
    base = pmod(xxhash64("anchor"), lit(num_cells))
    salt = pmod(xxhash64("doc_id"), coalesce("parts", lit(1)))
    return sets.withColumns(
        {
            "cell": (base + salt) % num_cells,
            "parent": (base + floor(salt / 2)) % num_cells,
        }
    ).drop("parts")


def _with_root(sets: DataFrame, roots: DataFrame, root_col: str) -> DataFrame:
    return sets.join(roots.toDF("doc_id", root_col), "doc_id", "left").withColumn(
        root_col, coalesce(root_col, "doc_id")
    )


def _build_cross_cell_probes(
    sets: DataFrame, threshold: Fraction, groups_are_connected: bool, stage: Stage
) -> DataFrame:
    """Replicate each set to every other cell (``host``) where a set with the same ``cell`` and ``party`` may match.

    ``party`` identifies a group of sets. Each pair of cells is probed in one direction only. If each group is
    already known to be connected, the group that has a token in the most cells instead sends no probes for that
    token, and the other groups probe it.
    """
    numerator = threshold.numerator
    denominator = threshold.denominator
    prefix = f"slice(tokens, 1, int(size(tokens) - (size * {numerator} + {denominator - 1}) DIV {denominator} + 1))"
    postings = sets.selectExpr(
        "cell",
        "party",
        "size",
        "size(tokens) AS listed",
        f"posexplode({prefix}) AS (at, token)",
    )
    # Positional filter: the size of the largest set that could match if this were the first shared token.
    max_match_size = expr(
        f"(listed - at) * {numerator + denominator}L DIV {numerator} - size"
    )
    size_bounds = F.min("size").alias("size"), F.max("reach").alias("reach")
    group_bounds = stage(
        postings.withColumn("reach", max_match_size)
        .groupBy("token", "cell", "party")
        .agg(*size_bounds)
    )
    cell_bounds = (
        group_bounds.groupBy("token", "cell")
        .agg(*size_bounds)
        .toDF("token", "host", "host_size", "host_reach")
    )
    if groups_are_connected:
        cell_counts = group_bounds.groupBy("token", "party").count()
        top_groups = cell_counts.groupBy("token").agg(
            F.max(struct("count", "party"))["party"].alias("party")
        )
        candidates = (
            group_bounds.join(top_groups, ["token", "party"], "left_anti")
            .join(cell_bounds, "token")
            .filter("host != cell")
        )
    else:
        candidates = group_bounds.join(cell_bounds, "token").filter("host < cell")
    probe_targets = (
        candidates.filter("size <= host_reach AND host_size <= reach")
        .select("cell", "party", "host")
        .distinct()
    )
    return sets.join(stage(probe_targets), ["cell", "party"])


def _compare_salted_group(
    group: pa.Table, threshold: Fraction, self_join: bool
) -> pa.Table:
    """Match probe sets against a cell's index. With ``self_join``, salt 0 also matches the cell against itself.

    Returns one row per matched set with its id, the id of a set in the same component, and its matching document count.
    """
    group = group.sort_by(
        [("is_host", "descending"), ("anchor", "ascending"), ("doc_id", "ascending")]
    )
    doc_ids, weights, anchors, is_build = (
        group[name].to_numpy() for name in ("doc_id", "weight", "anchor", "is_host")
    )
    sets = Sets(
        *from_list_array(group["tokens"].combine_chunks()), group["size"].to_numpy()
    )
    num_build_rows = int(is_build.sum())
    probe_rows = np.arange(
        0 if self_join and group["lane"][0].as_py() == 0 else num_build_rows, len(group)
    )
    components = np.arange(len(group))
    link_counts = np.zeros(len(group), np.int64)
    if num_build_rows and len(probe_rows):
        index = SkipIndex(sets.take(np.arange(num_build_rows)), threshold)
        for start, stop in pairwise(
            run_offsets(anchors[probe_rows], probe_rows // _SETS_PER_LOOKUP)
        ):
            for offset, matches in index.answers(sets.take(probe_rows[start:stop])):
                if not len(matches):
                    continue
                row = probe_rows[start + offset]
                # A self-match means the set's documents match each other; exclude the document itself from the count.
                link_counts[row] += weights[matches].sum() - (row in matches)
                if row >= num_build_rows:
                    link_counts[matches] += weights[row]
                to_merge = (
                    components[matches]
                    if row >= num_build_rows
                    else components[np.append(matches, row)]
                )
                components[row] = to_merge.min()
                if to_merge.max() > components[row]:
                    components[np.isin(components, to_merge, kind="table")] = (
                        components[row]
                    )
    result = pa.table(
        {"doc_id": doc_ids, "linked_id": doc_ids[components], "n_links": link_counts}
    )
    return result.filter(link_counts > 0)
