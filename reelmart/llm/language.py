"""Language identification by sparse logistic regression on TF-IDF character n-grams, with calibrated scores."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, count_distinct, create_map, lit, xxhash64

from reelmart.llm.arrays import list_sums, lengths_to_offsets, value_counts
from reelmart.llm.corpus import (
    iter_chunks,
    broadcast_with_code,
    spread,
    make_text_udf,
    with_struct_fields,
)
from reelmart.llm.linear import SPARSE_ROW_SCHEMA, LinearModel, SparseRows, fit_ftrl

UNDETERMINED = "und"

_MAX_NGRAM = 3
_FEATURE_BITS = 18
_NUM_FEATURES = 1 << _FEATURE_BITS
# Small enough for a chunk to stay in the CPU cache, and for a row index and a feature id to pack into 32 bits.
_CHUNK_BYTES = 128 * 1024
_MIN_UPDATES = 3_000


class LanguageModel(NamedTuple):
    """The known languages, n-gram IDF weights and classifier (``None`` if there was no labelled data)."""

    languages: list[str]
    idf: np.ndarray
    classifier: LinearModel | None

    def predict(self, texts: pa.Array) -> pa.StructArray:
        """Return ``lang_pred`` and its calibrated probability ``score``, or ``und`` and 0 for a text with no letters."""
        class_ids = np.full(len(texts), len(self.languages))
        scores = np.zeros(len(texts))
        if self.classifier:
            has_letter = (
                pc.match_substring_regex(texts, r"\pL")
                .fill_null(False)
                .to_numpy(zero_copy_only=False)
            )
            probabilities = self.classifier.probabilities(
                _compute_tf_idf(texts, self.idf)
            )[has_letter]
            class_ids[has_letter], scores[has_letter] = probabilities.argmax(
                axis=1
            ), probabilities.max(axis=1)
        names = pa.array([*self.languages, UNDETERMINED]).take(class_ids)
        return pa.StructArray.from_arrays([names, scores], ["lang_pred", "score"])


def train_language_model(
    labelled_df: DataFrame,
    max_rows: int = 8_000,
    l1: float = 0.02,
    l2: float = 0.01,
    learning_rate: float = 0.5,
) -> LanguageModel:
    """Train on rows with a non-null ``lang`` and a ``text`` containing a letter. No other column is read.

    Document frequencies are computed over all such rows. The classifier uses at most ``max_rows`` distinct rows,
    sampled by text hash and balanced across languages where possible. A fifth of each language's sample is held out
    for temperature scaling. If no rows qualify, the model predicts ``und`` for every text.
    """
    df = labelled_df.select(col("text").cast("string"), col("lang").cast("string"))
    df = df.filter(col("lang").isNotNull() & col("text").rlike(r"\p{L}"))
    counts = df.groupBy("lang").agg(
        count("*").alias("rows"), count_distinct(xxhash64("text")).alias("texts")
    )
    counts = counts.orderBy("lang").take(max_rows + 1)
    texts_per_lang = {row.lang: row.texts for row in counts}
    if len(texts_per_lang) > max_rows:
        raise ValueError("there are more languages than rows to learn from")
    if not texts_per_lang:
        return LanguageModel([], np.zeros(0, np.float32), None)
    idf = _compute_idf(spread(df.select("text")), sum(row.rows for row in counts))

    # A text's normalized hash times its language's distinct text count estimates its rank within that language.
    num_texts = create_map(
        *[lit(item) for pair in texts_per_lang.items() for item in pair]
    )[col("lang")]
    ranked_df = df.withColumn("place", (xxhash64("text") / 2.0**64 + 0.5) * num_texts)
    sampled_df = (
        ranked_df.filter(col("place") <= max_rows / len(texts_per_lang))
        .distinct()
        .orderBy("place", "lang")
        .limit(max_rows)
    )
    vectorize = make_text_udf(
        lambda texts: _compute_tf_idf(texts, idf).to_arrow(),
        SPARSE_ROW_SCHEMA,
        _CHUNK_BYTES,
    )
    cores = df.sparkSession.sparkContext.defaultParallelism
    sample = (
        sampled_df.repartition(cores)
        .select("lang", "place", vectorize(col("text")).alias("vector"))
        .toArrow()
    )
    sample = sample.sort_by([("lang", "ascending"), ("place", "ascending")])

    languages = list(texts_per_lang)
    vectors = SparseRows.from_arrow(sample["vector"])
    labels = pc.index_in(sample["lang"], pa.array(languages)).to_numpy()
    is_holdout = (np.arange(len(labels)) - np.searchsorted(labels, labels)) % 5 == 4
    train_idx = np.flatnonzero(~is_holdout)
    holdout_idx = np.flatnonzero(is_holdout)
    epochs = max(2, min(30, _MIN_UPDATES // max(len(train_idx), 1)))
    classifier = fit_ftrl(
        vectors.take(train_idx),
        np.eye(len(languages))[labels[train_idx]],
        _NUM_FEATURES,
        learning_rate,
        l1,
        l2,
        epochs,
    )
    return LanguageModel(
        languages,
        idf,
        classifier.calibrated(vectors.take(holdout_idx), labels[holdout_idx]),
    )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred`` and ``score`` columns, predicted from each row's full ``text`` only.

    A null text or one with no letters gets ``und`` with score 0. Ties go to the language that sorts first.
    """
    return with_struct_fields(spread(docs), _predict_language(docs, model))


def filter_by_language(
    docs: DataFrame,
    model: LanguageModel,
    languages: list[str] | None = None,
    min_score: float = 0.5,
) -> DataFrame:
    """Keep rows predicted as one of ``languages`` (default: all known languages) with at least ``min_score``.

    If the model has no classifier, only texts with no letters are dropped.
    """
    if not model.classifier:
        return docs.filter(col("text").rlike(r"\p{L}"))
    prediction = _predict_language(docs, model)
    return spread(docs).filter(
        prediction["lang_pred"].isin(languages or model.languages)
        & (prediction["score"] >= min_score)
    )


def _predict_language(docs: DataFrame, model: LanguageModel) -> Column:
    broadcast_model = broadcast_with_code(docs.sparkSession, model)
    predict = make_text_udf(
        lambda texts: broadcast_model.value.predict(texts),
        "lang_pred string, score double",
        _CHUNK_BYTES,
    )
    return predict(col("text"))


def _compute_idf(texts: DataFrame, num_docs: int) -> np.ndarray:
    def count_doc_freqs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        doc_freqs = np.zeros(_NUM_FEATURES, np.int64)
        for chunk in iter_chunks(batches, _CHUNK_BYTES):
            np.add.at(doc_freqs, _count_ngrams(chunk["text"]).features, 1)
        yield pa.record_batch(
            {"feature": np.flatnonzero(doc_freqs), "holders": doc_freqs[doc_freqs > 0]}
        )

    totals = (
        texts.mapInArrow(count_doc_freqs, "feature long, holders long")
        .groupBy("feature")
        .sum("holders")
        .toArrow()
    )
    idf = np.full(_NUM_FEATURES, np.log(1 + num_docs) + 1, np.float32)
    idf[totals[0].to_numpy()] -= np.log1p(totals[1].to_numpy())
    idf[0] = 0
    return idf


def _compute_tf_idf(texts: pa.Array, idf: np.ndarray) -> SparseRows:
    """Compute L2-normalized TF-IDF vectors with sublinear term frequency."""
    features, counts, offsets = _count_ngrams(texts)
    values = (1 + np.log(counts, dtype=np.float32)) * idf[features]
    norms = np.sqrt(list_sums(values * values, offsets, np.float32)).clip(min=1e-9)
    return SparseRows(features, values / np.repeat(norms, np.diff(offsets)), offsets)


def _count_ngrams(texts: pa.Array) -> SparseRows:
    """Count hashed character n-grams in each lowercased text, treating anything but letters and marks as whitespace.

    N-grams that would run past the end of a text are mapped to feature 0.
    """
    normalized = pc.utf8_lower(
        pc.replace_substring_regex(texts.fill_null(""), r"[^\x00-\x7F\pL\pM]", " ")
    )
    padded = [f" {text} " for text in normalized.to_pylist()]
    code_points = np.frombuffer(
        ("".join(padded) + " " * _MAX_NGRAM).encode("utf-32-le"), np.uint32
    )
    code_points = code_points * (
        (code_points - ord("a") < 26) | (code_points >= 0x80)
    ) + np.uint32(1)
    offsets = lengths_to_offsets([len(text) for text in padded])
    row_prefixes = np.arange(len(texts) + 1, dtype=np.uint32) << _FEATURE_BITS

    keys = np.empty((_MAX_NGRAM, offsets[-1]), np.uint32)
    hashes = np.uint32(0)
    for shift, ngram_keys in enumerate(keys):
        hashes = (hashes + code_points[shift : shift + len(ngram_keys)]) * np.uint32(
            0x9E3779B1
        )
        np.right_shift(hashes, 32 - _FEATURE_BITS, out=ngram_keys)
        ngram_keys[(offsets[1:, None] - np.arange(1, shift + 1)).ravel()] = 0
    keys |= np.repeat(row_prefixes[:-1], np.diff(offsets))
    keys, counts = value_counts(keys.ravel())
    return SparseRows(
        (keys & (_NUM_FEATURES - 1)).astype(np.int64),
        counts,
        np.searchsorted(keys, row_prefixes),
    )
