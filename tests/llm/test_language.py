"""Tests for the sparse linear classifier and language identification."""

import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from reelmart.llm.language import (
    identify_languages,
    filter_by_language,
    train_language_model,
)
from reelmart.llm.linear import LinearModel, SparseRows, fit_ftrl
from reelmart.llm.queries import document_languages
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    read_column_by_id,
    documents,
    make_edge_case_rows,
)

# Synthetic languages, each with a distinct alphabet.
ALPHABETS = {"xa": "aehnow  ", "xb": "бгджзи  ", "xc": "日本語の文"}


def dense_to_sparse_rows(matrix):
    num_rows, num_cols = matrix.shape
    return SparseRows(
        np.tile(np.arange(num_cols), num_rows),
        matrix.ravel(),
        np.arange(num_rows + 1) * num_cols,
    )


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(0)
    languages = ["xa"] * 300 + ["xb"] * 30 + ["xc"] * 6
    rows = [("".join(rng.choices(ALPHABETS[lang], k=60)), lang) for lang in languages]
    train_df = spark.createDataFrame(
        [*rows, (None, "xd"), ("123", "xd"), ("text", None)], "text string, lang string"
    )
    return train_language_model(train_df.coalesce(2), max_rows=90)


def test_l1_penalty_zeroes_uninformative_features():
    matrix = np.random.default_rng(0).normal(size=(600, 20))
    features = dense_to_sparse_rows(matrix)
    labels = matrix[:, :3].argmax(axis=1)
    fitted_model = fit_ftrl(
        features, np.eye(3)[labels], 20, rate=0.5, l1=35, l2=0.1, epochs=2
    )
    assert np.flatnonzero(fitted_model.weights.any(axis=0)).tolist() == [0, 1, 2]
    assert (fitted_model.probabilities(features).argmax(axis=1) == labels).mean() > 0.9


def test_calibration_recovers_temperature():
    rng = np.random.default_rng(0)
    logits = rng.normal(size=(5_000, 3)) * 2
    labels = (logits + rng.gumbel(size=logits.shape)).argmax(axis=1)
    calibrated_model = LinearModel(3 * np.eye(3), np.zeros(3)).calibrated(
        dense_to_sparse_rows(logits), labels
    )
    assert calibrated_model.temperature == pytest.approx(3, rel=0.1)


def test_predicts_language_for_every_row_using_full_text(spark, model):
    rows = make_edge_case_rows(["日本の文", "one " + "жди гид " * 2_000])
    predictions = identify_languages(documents(spark, rows), model).collect()
    lang_by_text = {row.text: row.lang_pred for row in predictions}
    assert model.languages == list(ALPHABETS) and len(predictions) == len(rows)
    assert {text for text, lang in lang_by_text.items() if lang == "und"} == {
        None,
        "",
        EDGE_CASE_TEXTS[2],
        "123 456",
    }
    assert [
        lang_by_text[text] for text in ("One", "one " + "жди гид " * 2_000, "日本の文")
    ] == ["xa", "xb", "xc"]
    assert all(
        row.score == 0 if row.lang_pred == "und" else 1 / 3 <= row.score <= 1
        for row in predictions
    )


def test_score_is_independent_of_other_texts_in_batch(model):
    unbatched_scores = [
        model.predict(pa.array([text], pa.string()))[0]["score"].as_py()
        for text in EDGE_CASE_TEXTS
    ]
    assert model.predict(pa.array(EDGE_CASE_TEXTS)).field(
        "score"
    ).to_pylist() == pytest.approx(unbatched_scores, abs=1e-6)


def test_filter_keeps_only_requested_languages(spark, model):
    docs_df = documents(spark, [(1, "no one"), (2, "жди гид"), (3, "42"), (4, None)])
    assert [
        row.doc_id for row in filter_by_language(docs_df, model, ["xb"]).collect()
    ] == [2]


def test_duplicate_texts_do_not_reduce_training_sample_size(spark, monkeypatch):
    class_counts = []

    def fit_spy(features, targets, *args):
        class_counts.append(targets.sum(axis=0).tolist())
        return fit_ftrl(features, targets, *args)

    monkeypatch.setattr("reelmart.llm.language.fit_ftrl", fit_spy)
    rng = random.Random(0)
    rows = [
        ("".join(rng.choices(ALPHABETS[lang], k=60)), lang)
        for lang in ["xa"] * 100 + ["xb"] * 30
    ]
    for num_duplicates in (0, 1_000):
        train_df = spark.createDataFrame(
            rows + rows[-1:] * num_duplicates, "text string, lang string"
        )
        train_language_model(train_df.coalesce(2), max_rows=80)
    assert class_counts[0] == class_counts[1] and class_counts[1][1] == 24


def test_model_trained_without_labels_predicts_undetermined(spark):
    docs_df = documents(spark, [(1, "text"), (2, "42")]).withColumn("lang", lit(None))
    empty_model = train_language_model(docs_df)
    assert {
        row.lang_pred for row in identify_languages(docs_df, empty_model).collect()
    } == {"und"}
    assert [
        row.doc_id for row in filter_by_language(docs_df, empty_model).collect()
    ] == [1]
    assert identify_languages(documents(spark, []), empty_model).collect() == []


def test_held_out_accuracy_on_sample_data(spark, sample_dir):
    labels = read_column_by_id(sample_dir, "documents", "lang")
    predictions = document_languages(spark, sample_dir).collect()
    held_out = [row for row in predictions if row.held_out]
    accuracy = np.mean([row.lang_pred == labels[row.doc_id] for row in held_out])
    assert len(predictions) == len(labels) and accuracy >= 0.98
    assert np.mean([row.score for row in held_out]) == pytest.approx(accuracy, abs=0.03)
