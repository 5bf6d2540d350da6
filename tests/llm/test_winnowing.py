"""Tests for winnowing fingerprints, checked against a reference implementation."""

import pytest
import regex
import xxhash
from pyspark.sql.functions import col

from reelmart.llm import winnowing
from reelmart.llm.winnowing import (
    format_fingerprints,
    fingerprint_documents,
    fingerprint_similarity,
    find_shared_fingerprints,
    winnow,
)
from tests.llm.corpora import documents, make_edge_case_rows, generate_text

WORD_PATTERN = r"[぀-ヿ㐀-鿿]|[\p{L}\p{M}\p{N}]{1,16}"


def compute_reference_fingerprints(text, k, window_size, token_pattern):
    digests = [
        xxhash.xxh64_digest(token.encode(), 42)
        for token in regex.findall(token_pattern, text)
    ]
    codes = [
        int.from_bytes(digest, signed=True) % winnowing.UNIT_CODES + 1
        for digest in digests
    ]
    kgrams = [codes[i : i + k] for i in range(max(len(codes) - k + 1, bool(codes)))]
    hashes = [
        sum(c * winnowing.BASE**n for n, c in enumerate(reversed(kgram)))
        % winnowing.MODULUS
        for kgram in kgrams
    ]
    windows = [
        range(len(hashes))[i : i + window_size]
        for i in range(max(len(hashes) - window_size + 1, bool(hashes)))
    ]
    return sorted(
        {
            (i, hashes[i])
            for i in (
                min(reversed(positions), key=hashes.__getitem__)
                for positions in windows
            )
        }
    )


@pytest.mark.parametrize(
    "k, window, by_character", [(3, 4, False), (20, 7, True), (1, 1, False)]
)
def test_fingerprints_match_reference_implementation(spark, k, window, by_character):
    rows = make_edge_case_rows(generate_text(seed, seed) for seed in range(1, 40))
    spark_pattern, python_pattern = (
        ("(?s).", "(?s).") if by_character else (winnowing.WORD_UNITS, WORD_PATTERN)
    )
    actual = fingerprint_documents(
        documents(spark, rows), k, window, spark_pattern
    ).collect()
    assert len(actual) == len(rows)
    for row in actual:
        assert list(map(tuple, row.fingerprints)) == compute_reference_fingerprints(
            (row.text or "").lower(), k, window, python_pattern
        )


def test_locates_every_shared_six_word_span(spark):
    spans = [" ".join(f"r{n}x{i}" for i in range(6)) for n in range(40)]
    rows = [(n, f"a{n} {span} b{n}") for n, span in enumerate(spans)]
    rows += [
        (100 + n, f"c{n}, d{n}, e{n}: {span.upper()}!") for n, span in enumerate(spans)
    ]
    matches = find_shared_fingerprints(
        fingerprint_documents(documents(spark, rows))
    ).collect()
    expected_positions = {
        (row.doc_id, row.position + 2) for row in matches if row.doc_id < 100
    }
    assert {doc_id for doc_id, _ in expected_positions} == set(range(40))
    assert {
        (row.first_doc_id, row.position) for row in matches if row.doc_id >= 100
    } == expected_positions


def test_similarity_reflects_text_overlap(spark):
    text = generate_text(1, 800)
    pairs = [
        (text, text),
        (text, f"{generate_text(1, 600)} {generate_text(2, 200)}"),
        (text, generate_text(3, 800)),
        (None, ""),
        (text, None),
    ]
    fingerprints_df = spark.createDataFrame(pairs, "a string, b string").select(
        *[winnow(col(name)).alias(name) for name in "ab"]
    )
    similarities, formatted = zip(
        *fingerprints_df.coalesce(1)
        .select(
            fingerprint_similarity(col("a"), col("b")), format_fingerprints(col("b"))
        )
        .collect()
    )
    assert similarities == pytest.approx([1, 0.6, 0, 1, 0], abs=0.05)
    assert regex.fullmatch(r"(\d+:[0-9A-F]+ ?)+", formatted[0]) and formatted[3:] == (
        "",
        "",
    )


def test_plan_has_no_python_udf_or_shuffle(spark, sample_dir):
    fingerprints_df = fingerprint_documents(
        spark.read.parquet(f"{sample_dir}/documents.parquet")
    )
    assert not regex.search(
        "Python|Arrow|Exchange",
        fingerprints_df._jdf.queryExecution().executedPlan().toString(),
    )
    assert fingerprint_documents(documents(spark, [])).collect() == []


def test_fingerprints_distinguish_symbol_only_texts(spark):
    texts = ["#$%& *+-/ <=>?", "#$%&*+-/<=>?\n", "🙂🙂 !!!! ....", " \n"]
    actual = (
        fingerprint_documents(documents(spark, enumerate(texts)))
        .orderBy("doc_id")
        .collect()
    )
    original, respaced, unrelated, blank = (
        {fingerprint.hash for fingerprint in row.fingerprints} for row in actual
    )
    assert original and original == respaced
    assert unrelated and not original & unrelated
    assert not blank
