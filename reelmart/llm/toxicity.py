"""Toxicity scoring with weak supervision.

Labeling functions (lexicons and regexes) vote on every document. A generative label model estimates their
accuracies and correlations from the votes and assigns each document a probabilistic label. A linear classifier over
words, stems and votes is trained on those labels, so it generalizes to terms that no labeling function covers.
"""

from __future__ import annotations

from collections.abc import Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, xxhash64

from reelmart.llm.arrays import parent_indices, run_offsets
from reelmart.llm.corpus import (
    sample_by_hash,
    broadcast_with_code,
    spread,
    make_text_udf,
    workspace,
)
from reelmart.llm.label_model import LabelModel, fit_label_model
from reelmart.llm.linear import SPARSE_ROW_SCHEMA, LinearModel, SparseRows, fit_ftrl
from reelmart.llm.toxicity_voters import (
    PATTERNS,
    WORD_LISTS,
    LabelingFunctions,
    extract_cues,
    fit_lexicons,
)

_HASHED_FEATURES = 1 << 20
_CHUNK_BYTES = 512 * 1024
_MIN_UPDATES = 6_000


class ToxicityModel(NamedTuple):
    """The labeling functions, the label model fitted to their votes, and the classifier trained on its labels."""

    voters: LabelingFunctions
    label_model: LabelModel
    classifier: LinearModel

    def score(self, texts: pa.Array) -> pa.Array:
        """Return the probability that each text is toxic."""
        return pa.array(
            self.classifier.probabilities(_features(texts, self.voters))[:, 1]
        )


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame | None = None,
    word_lists: Mapping[str, str] = WORD_LISTS,
    patterns: Mapping[str, str] = PATTERNS,
    max_labelled: int = 30_000,
    max_rows: int = 6_000,
) -> ToxicityModel:
    """Train a model on the texts in ``docs`` and optional ``labels`` with ``doc_id`` and ``toxic`` (0 or 1).

    Up to ``max_labelled`` labels, sampled by hash, are used to induce extra lexicons and anchor the label model,
    which is fitted to the votes on all documents. The classifier is trained on up to ``max_rows`` documents, half
    of them likely toxic if enough exist. Other label values are ignored, and an id with several labels takes the
    maximum. If ``docs`` is empty, the model scores every text below 0.5.
    """
    spark = docs.sparkSession
    texts = docs.select(col("doc_id").cast("long"), col("text").cast("string"))
    if labels is None:
        labels = spark.createDataFrame([], "doc_id long, toxic int")
    valid_labels = labels.select(
        col("doc_id").cast("long"), col("toxic").cast("int")
    ).where("toxic IN (0, 1)")
    valid_labels = valid_labels.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    with workspace(spark) as stage:
        sampled_labels = broadcast(
            stage(sample_by_hash(valid_labels, xxhash64("doc_id"), max_labelled))
        )
        labeled_texts = stage(
            texts.join(sampled_labels, "doc_id")
            .groupBy("text")
            .agg(F.max("toxic").alias("toxic"))
        )
        labeling_fns = LabelingFunctions(
            fit_lexicons(spread(labeled_texts), word_lists, _CHUNK_BYTES),
            dict(patterns),
        )
        if len(labeling_fns.names) > 63:
            raise ValueError("the votes on a text must fit in 63 bits")
        vote_bits = np.arange(len(labeling_fns.names))

        def compute_vote_bitmask(chunk: pa.Array) -> pa.Array:
            return pa.array(
                labeling_fns.vote(chunk, extract_cues(chunk)) @ (1 << vote_bits)
            )

        vote_udf = make_text_udf(compute_vote_bitmask, "long", _CHUNK_BYTES)
        with_labels = spread(texts).join(sampled_labels, "doc_id", "left")
        doc_votes = stage(
            with_labels.select(
                xxhash64("text").alias("key"),
                vote_udf(col("text")).alias("ballot"),
                "toxic",
            )
        )
        vote_counts = (
            doc_votes.groupBy("ballot", "toxic")
            .count()
            .orderBy("ballot", "toxic")
            .toPandas()
        )
        votes = vote_counts["ballot"].to_numpy(np.int64)[:, None] >> vote_bits & 1
        label_model = fit_label_model(
            votes,
            vote_counts["count"].to_numpy(float),
            vote_counts["toxic"].to_numpy(float),
        )

        is_likely_toxic = col("ballot").isin(
            vote_counts["ballot"][label_model.posterior(votes) >= 0.5].tolist()
        )
        deduplicated = stage(
            doc_votes.groupBy("key", "ballot").agg(F.max("toxic").alias("toxic"))
        )
        positives, negatives = (
            sample_by_hash(deduplicated.where(condition), col("key"), max_rows // 2)
            for condition in (is_likely_toxic, ~is_likely_toxic)
        )
        sampled_votes = broadcast(positives.union(negatives))
        features_udf = make_text_udf(
            lambda chunk: _features(chunk, labeling_fns).to_arrow(),
            SPARSE_ROW_SCHEMA,
            _CHUNK_BYTES,
        )
        sampled_texts = (
            texts.select(xxhash64("text").alias("key"), "text")
            .join(sampled_votes, "key")
            .distinct()
        )
        training_set = (
            sampled_texts.select(
                "key", "ballot", "toxic", features_udf(col("text")).alias("vector")
            )
            .toArrow()
            .sort_by("key")
        )

    gold_labels = training_set["toxic"].cast(pa.float64()).to_numpy()
    weak_labels = label_model.posterior(
        training_set["ballot"].to_numpy()[:, None] >> vote_bits & 1
    )
    posterior = np.where(np.isnan(gold_labels), weak_labels, gold_labels)
    features = SparseRows.from_arrow(training_set["vector"])
    targets = np.stack((1 - posterior, posterior), axis=1)
    epochs = max(2, min(30, _MIN_UPDATES // max(len(targets), 1)))
    classifier = fit_ftrl(
        features,
        targets,
        _HASHED_FEATURES + len(vote_bits),
        rate=0.5,
        l1=0.05,
        l2=0.01,
        epochs=epochs,
    )
    if not len(targets):
        classifier = classifier._replace(bias=np.log([0.99, 0.01]))
    return ToxicityModel(labeling_fns, label_model, classifier)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add ``score``, the probability that a row's full ``text`` is toxic. Null text is treated as empty."""
    return spread(docs).withColumn("score", _predict_toxicity(docs, model))


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Return the rows with a toxicity score below ``threshold``."""
    return spread(docs).where(_predict_toxicity(docs, model) < threshold)


def _predict_toxicity(docs: DataFrame, model: ToxicityModel) -> Column:
    broadcast_model = broadcast_with_code(docs.sparkSession, model)
    return make_text_udf(
        lambda texts: broadcast_model.value.score(texts), "double", _CHUNK_BYTES
    )(col("text"))


def _features(texts: pa.Array, labeling_fns: LabelingFunctions) -> SparseRows:
    """Build sparse features: votes, log counts of lexicon cues, and L2-normalized indicators for all other words.

    Only the last group is normalized, because abuse is no less toxic in a long text.
    """
    cues = extract_cues(texts)
    in_lexicon = (
        cues.within(np.sort(np.concatenate(list(labeling_fns.lexicons.values())))) >= 0
    )
    selected = np.flatnonzero(in_lexicon | (cues.hashes & 1 == 1)[cues.codes])
    rows = parent_indices(np.diff(cues.offsets))[selected]
    values = np.where(
        in_lexicon[selected],
        np.log1p(cues.counts[selected]),
        np.bincount(rows).clip(min=1)[rows] ** -0.5,
    )
    vote_rows, vote_cols = np.nonzero(labeling_fns.vote(texts, cues))
    feature_ids = np.append(
        (cues.hashes[cues.codes[selected]] >> 1) % _HASHED_FEATURES,
        _HASHED_FEATURES + vote_cols,
    )

    keys = np.append(rows, vote_rows) << 32 | feature_ids
    order = np.argsort(keys)
    starts = run_offsets(keys[order])[:-1]
    keys = keys[order[starts]]
    values = np.maximum.reduceat(
        np.append(values, np.ones(len(vote_cols)))[order], starts
    )
    return SparseRows(
        keys & 0xFFFFFFFF,
        values,
        np.searchsorted(keys, np.arange(len(texts) + 1) << 32),
    )
