"""Tests for the corpus pipeline on handcrafted cases. The toxic texts and the languages are synthetic."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, length, lit, when

import corpus_pipeline
from reelmart.storage.scratch import staged
from tests.comparison import assert_rows_equal
from tests.llm.corpora import (
    deduplicate_by_id,
    documents,
    replace_random_words,
    make_edge_case_rows,
    generate_text,
)

PIPELINE_STAGES = dict(corpus_pipeline.STAGES)
EDGE_CASE_ROWS = make_edge_case_rows(
    generate_text(seed, 40) for seed in range(200, 220)
)

# The edge-case rows each filter stage should retain. None is toxic, and only "One" duplicates another document.
RETAINED_ROWS_BY_STAGE = {
    "toxicity": EDGE_CASE_ROWS,
    "language_id": [
        row for row in EDGE_CASE_ROWS if any(map(str.isalpha, row[1] or ""))
    ],
    "jaccard_join": [
        row for row in deduplicate_by_id(EDGE_CASE_ROWS).items() if row[1] != "One"
    ],
    "substring_dedup": list(deduplicate_by_id(EDGE_CASE_ROWS).items()),
}


def make_docs_with_nulls_and_conflicts(spark, rows):
    """Create documents with nulls in every standard column, plus columns that collide with operator outputs."""
    conflicting_names = (
        "lang_pred",
        "component_id",
        "n_shingles",
        "n_removed",
        "sequence_id",
        "key",
        "ballot",
    )
    columns = {
        "lang": when(col("doc_id") % 3 > 0, "xa"),
        "source": lit(None).cast("string"),
        "n_chars": when(col("doc_id") % 2 == 0, length("text")),
    }
    return staged(
        documents(spark, rows).withColumns(
            columns | dict.fromkeys(conflicting_names, lit("extra"))
        )
    )


def write_labels(data_dir, labels):
    columns = {
        "doc_id": pa.array(labels, pa.int64()),
        "toxic": pa.array(labels.values(), pa.int32()),
    }
    pq.write_table(pa.table(columns), data_dir / "labels.parquet")


def test_each_stage_drops_only_expected_documents(spark, tmp_path):
    texts = {doc_id: generate_text(doc_id, 200) for doc_id in range(60)}
    texts |= {
        doc_id: f"{generate_text(doc_id, 80)} stupid idiot" for doc_id in range(60, 70)
    }
    texts |= {
        70: None,
        71: "",
        72: "404 ...",
        73: texts[1],
        74: replace_random_words(texts[2], 0, 1),
    }
    texts |= {
        75: f"{generate_text(75, 100)} {generate_text(3, 60)}",
        76: generate_text(4, 60),
    }
    write_labels(tmp_path, {doc_id: int(doc_id >= 60) for doc_id in range(0, 70, 2)})
    docs_df = documents(
        spark, [*texts.items(), (5, texts[5]), (None, generate_text(77, 50))]
    )
    lang_col = when(col("doc_id") % 7 > 0, "xa")
    docs_df = staged(
        docs_df.withColumns({"lang": lang_col, "n_chars": length("text").cast("long")})
    )

    *filter_stages, (_, pack) = corpus_pipeline.STAGES
    remaining_ids = {*texts, None}
    dropped_by_stage = {}
    for name, stage in filter_stages:
        input_df, docs_df = docs_df, staged(stage(spark, docs_df, str(tmp_path)))
        assert docs_df.dtypes == input_df.dtypes
        rows = docs_df.collect()
        dropped_by_stage[name] = remaining_ids - {row.doc_id for row in rows}
        remaining_ids -= dropped_by_stage[name]
    assert list(dropped_by_stage.values()) == [
        set(range(60, 70)),
        {70, 71, 72},
        {73, 74, None},
        {76},
    ]
    expected = {doc_id: texts[doc_id] for doc_id in range(60)} | {
        75: generate_text(75, 100)
    }
    assert sorted((row.doc_id, row.text, row.n_chars) for row in rows) == [
        (doc_id, text, len(text)) for doc_id, text in expected.items()
    ]
    assert sorted(
        row.doc_id for row in pack(spark, docs_df, str(tmp_path)).collect()
    ) == list(expected)


def test_empty_corpus_returns_no_sequences(spark, tmp_path):
    write_labels(tmp_path, {})
    documents(spark, []).withColumn("lang", lit("xa")).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []


@pytest.mark.parametrize("name", RETAINED_ROWS_BY_STAGE)
def test_isolated_stage_leaves_retained_edge_case_rows_unchanged(spark, tmp_path, name):
    write_labels(tmp_path, {None: 1, 0: None, 1: 7, 10: 0, 11: 0})
    result_df = PIPELINE_STAGES[name](
        spark, make_docs_with_nulls_and_conflicts(spark, EDGE_CASE_ROWS), str(tmp_path)
    )
    expected_df = make_docs_with_nulls_and_conflicts(
        spark, RETAINED_ROWS_BY_STAGE[name]
    )
    assert result_df.dtypes == expected_df.dtypes
    assert_rows_equal(result_df, expected_df)


def test_isolated_packing_stage_packs_each_edge_case_id_once(spark, tmp_path):
    chunks = PIPELINE_STAGES["best_fit_packing"](
        spark, make_docs_with_nulls_and_conflicts(spark, EDGE_CASE_ROWS), str(tmp_path)
    ).collect()
    assert sorted(chunk.doc_id for chunk in chunks if chunk.token_start == 0) == list(
        deduplicate_by_id(EDGE_CASE_ROWS)
    )
    assert [
        chunk.n_tokens
        for chunk in chunks
        if not deduplicate_by_id(EDGE_CASE_ROWS)[chunk.doc_id]
    ] == [1, 1]
