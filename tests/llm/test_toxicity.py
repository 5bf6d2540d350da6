"""Tests for the label model and the toxicity classifier. All abusive text is synthetic test data."""

import numpy as np
import pyarrow as pa
import pytest

from reelmart.llm import toxicity_voters
from reelmart.llm.label_model import fit_label_model
from reelmart.llm.queries import toxicity_scores
from reelmart.llm.toxicity import drop_toxic, score_toxicity, train_toxicity_model
from tests.llm.corpora import (
    read_column_by_id,
    documents,
    replace_random_words,
    make_edge_case_rows,
    generate_text,
)


def test_learns_accuracies_and_correlations_without_labels():
    rng = np.random.default_rng(0)
    labels = rng.random(50_000) < 0.2
    vote_rates = np.array([[0.02, 0.05, 0.1, 0.03, 0.2], [0.8, 0.7, 0.6, 0.5, 0.6]])
    votes = rng.random((len(labels), 5)) < vote_rates[labels.astype(int)]
    correlated_votes = votes[:, 4] ^ (rng.random(len(labels)) < 0.02)
    patterns, counts = np.unique(
        np.column_stack((votes, correlated_votes)).astype(int),
        axis=0,
        return_counts=True,
    )
    model = fit_label_model(patterns, counts, np.full(len(counts), np.nan))
    assert model.prior[1] == pytest.approx(0.2, abs=0.03)
    assert model.accuracies[:5] == pytest.approx(
        [labels[vote_mask].mean() for vote_mask in votes.T], abs=0.06
    )
    assert model.correlations[4, 5] > 0.9 and abs(model.correlations[0, 4]) < 0.1
    base_posterior, correlated_posterior = model.posterior(
        np.array([[0, 0, 1, 0, 1, 0], [0, 0, 1, 0, 1, 1]])
    )
    assert correlated_posterior == pytest.approx(base_posterior, abs=0.08)


def test_builtin_labelling_functions_detect_explicit_abuse(spark):
    toxic_phrases = [
        "You are an idiot, a stupid clown.",
        "What pathetic trash, shut up loser.",
        "worthless scum, you moron",
    ]
    rows = make_edge_case_rows(
        [
            f"{generate_text(seed, 50)} {toxic_phrases[seed % 3] * (seed % 5 == 0)}"
            for seed in range(100, 250)
        ]
    )
    docs_df = documents(spark, rows)
    actual = score_toxicity(docs_df, train_toxicity_model(docs_df)).collect()
    assert len(actual) == len(rows) and all(0 <= row.score <= 1 for row in actual)
    assert all(
        (row.score >= 0.5) == (row.text or "").endswith(tuple(toxic_phrases))
        for row in actual
    )
    assert len({row.score for row in actual if not row.text}) == 1


def test_learns_new_stems_from_labels_without_overfitting_to_near_duplicates(spark):
    base_text = f"{generate_text(1, 60)} harmless teapot"
    clean = [
        generate_text(seed, 60) + " trash collection" * (seed % 10 == 0)
        for seed in range(200, 400)
    ]
    toxic = [
        f"{generate_text(seed, 60)} zorbl{seed} zorbl{seed}x" for seed in range(20)
    ]
    toxic += [
        f"{replace_random_words(base_text, seed, 2)} zorbla zorblo"
        for seed in range(100)
    ]
    docs_df = documents(spark, enumerate(clean + toxic))
    labels = [
        (doc_id, int(doc_id >= len(clean)))
        for doc_id in range(0, len(clean + toxic), 2)
    ]
    labels = spark.createDataFrame(
        [*labels, (1, None), (3, 7), (None, 1), (999, 1), (0, 0)],
        "doc_id long, toxic int",
    )
    model = train_toxicity_model(docs_df, labels.coalesce(1))
    held_out_rows = [
        (1, f"{generate_text(50, 60)} Zorblish zorbling"),
        (2, f"{generate_text(51, 60)} harmless teapot trash"),
        (3, None),
    ]
    filtered_df = drop_toxic(documents(spark, held_out_rows), model)
    assert filtered_df.columns == docs_df.columns and sorted(
        row.doc_id for row in filtered_df.collect()
    ) == [2, 3]


def test_learns_rare_toxic_terms_despite_long_near_duplicates(spark):
    base_text = " ".join(f"long{number}" for number in range(21_000))
    clean = [generate_text(seed, 60) for seed in range(200, 300)]
    toxic = [f"{generate_text(seed, 60)} zorbl{seed} zorbl{seed}x" for seed in range(8)]
    toxic += [
        f"{replace_random_words(base_text, seed, 2)} grumph grumph"
        for seed in range(12)
    ]
    labels = [
        (doc_id, int(doc_id >= len(clean))) for doc_id in range(len(clean + toxic))
    ]
    labels = spark.createDataFrame(labels, "doc_id long, toxic int").coalesce(1)
    model = train_toxicity_model(documents(spark, enumerate(clean + toxic)), labels)
    toxic_score, clean_score = model.score(
        pa.array([f"{generate_text(50, 60)} Zorblish zorbling", generate_text(51, 60)])
    ).to_pylist()
    assert clean_score < 0.5 <= toxic_score


def test_lexicons_are_independent_of_batch_size(spark, monkeypatch):
    toxic_phrases = (
        ["zorbl grumph"] * 6 + ["grumph snarf"] * 3 + ["snarf"] * 2 + ["blig"] * 4
    )
    rows = [
        (f"{generate_text(seed, 10)} {phrase}", int(bool(phrase)))
        for seed, phrase in enumerate(toxic_phrases + [""] * 40)
    ]
    labelled_df = spark.createDataFrame(
        pa.table(list(zip(*rows)), ["text", "toxic"])
    ).coalesce(1)
    single_pass = toxicity_voters.fit_lexicons(labelled_df, {}, 2**16)
    monkeypatch.setattr(toxicity_voters, "_CUES_PER_PASS", 2)
    multi_pass = toxicity_voters.fit_lexicons(labelled_df, {}, 2**16)
    assert all(
        len(features) > 1 and np.array_equal(features, multi_pass[name])
        for name, features in single_pass.items()
    )


def test_model_trained_on_empty_input_flags_nothing(spark):
    docs_df = documents(spark, [])
    model = train_toxicity_model(docs_df)
    assert score_toxicity(docs_df, model).collect() == []
    assert max(model.score(pa.array([None, "text"])).to_pylist()) < 0.5


def test_held_out_f1_score_on_sample_data(spark, sample_dir):
    labels = read_column_by_id(sample_dir, "labels", "toxic")
    predictions = toxicity_scores(spark, sample_dir).collect()
    pairs = [
        (labels[row.doc_id], row.predicted)
        for row in predictions
        if row.held_out and row.doc_id in labels
    ]
    assert 2 * pairs.count((1, 1)) / np.sum(pairs) >= 0.85
