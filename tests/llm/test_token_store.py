"""Tests for token encoding, Re-Pair grammar compression and the token store."""

import zlib
from collections import Counter
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from reelmart.llm import token_ids
from reelmart.llm.grammar import compress
from reelmart.llm.queries import stored_token_ids
from reelmart.llm.token_ids import DEFAULT_TOKENIZER, Encoder, tokenizer_path
from reelmart.llm.token_store import TokenStore, write_token_store
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    deduplicate_by_id,
    read_column_by_id,
    documents,
    make_edge_case_rows,
    generate_text,
)

TEXT_FRAGMENTS = [
    *"aZé×ɏ1 \n\t\x00\x1c\x85 '.日🙂",
    "  ",
    "'s",
    "'ll",
    "the",
    "<|endoftext|>",
]


@pytest.fixture(scope="module")
def encode():
    tokenizer = Tokenizer.from_file(str(tokenizer_path(DEFAULT_TOKENIZER)))
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="module")
def encoder():
    return Encoder()


def encode_texts(encoder, texts):
    ids, offsets = encoder.encode(pa.array(texts, pa.string()))
    return [ids[start:stop].tolist() for start, stop in pairwise(offsets)]


@settings(max_examples=200, deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=20).map("".join),
        min_size=1,
        max_size=5,
    )
)
def test_cached_encoding_matches_tokenizer(encoder, encode, texts):
    assert encode_texts(encoder, texts) == list(map(encode, texts))


def test_cache_eviction_does_not_change_token_ids(encode, monkeypatch):
    monkeypatch.setattr(token_ids, "_CACHED_PARTS", 20)
    encoder = Encoder()
    for seed in range(4):
        texts = [*EDGE_CASE_TEXTS, generate_text(seed, 200)]
        assert encode_texts(encoder, texts) == list(map(encode, texts))


def test_normalising_tokenizer_encodes_whole_texts():
    tokenizer = Tokenizer.from_file(str(tokenizer_path("word_bpe_49k.json")))
    expected = [
        tokenizer.encode(text or "", add_special_tokens=False).ids
        for text in EDGE_CASE_TEXTS
    ]
    assert encode_texts(Encoder("word_bpe_49k.json"), EDGE_CASE_TEXTS) == expected


@settings(max_examples=200, deadline=None, database=None)
@given(
    st.lists(st.integers(0, 2), max_size=150),
    st.integers(2, 4),
    st.integers(0, 160),
    st.integers(0, 160),
)
def test_grammar_decodes_any_range_and_replaces_all_frequent_pairs(
    ids, min_count, start, stop
):
    grammar = compress(np.array(ids, np.int64), min_count)
    assert grammar.extract().tolist() == ids
    assert grammar.extract(start, stop).tolist() == ids[start:stop]
    assert max(Counter(pairwise(grammar.sequence)).values(), default=0) < min_count


def test_repeated_sequence_compresses_to_logarithmic_size():
    grammar = compress(np.tile(np.arange(100), 1024))
    assert len(grammar.sequence) + len(grammar.left) < 140
    assert grammar.extract(51_298, 51_302).tolist() == [98, 99, 0, 1]


def test_rules_for_ascending_ids_stay_shallow():
    grammar = compress(np.tile(np.arange(4_096), 4))
    assert grammar.lengths.sum() / 4_096 < 30


def test_store_contains_all_documents_in_order(spark, encode, tmp_path):
    rows = make_edge_case_rows(generate_text(seed, 2_000) for seed in range(70))
    write_token_store(
        documents(spark, rows), str(tmp_path), end_id=7, shard_bytes=30_000
    )
    store = TokenStore(spark, str(tmp_path))
    token_stream = []
    assert store.shards.select("part").distinct().count() > 1
    for row, (doc_id, text) in zip(
        sorted(store.documents().collect()),
        deduplicate_by_id(rows).items(),
        strict=True,
    ):
        ids = [*encode(text), 7]
        assert (*row[:3], np.frombuffer(row.ids, "<u4").tolist()) == (
            doc_id,
            len(token_stream),
            len(ids),
            ids,
        )
        token_stream += ids
    for start, stop in [
        (5, 9),
        (1_000, len(token_stream) - 1_000),
        (len(token_stream), len(token_stream) + 5),
    ]:
        span_bytes = b"".join(
            row.ids for row in sorted(store.span(start, stop).collect())
        )
        assert np.frombuffer(span_bytes, "<u4").tolist() == token_stream[start:stop]


def test_empty_input_writes_empty_store(spark, tmp_path):
    assert (
        write_token_store(documents(spark, []), str(tmp_path)).documents().collect()
        == []
    )


def test_checksums_match_on_sample_data(spark, sample_dir, encode):
    texts = read_column_by_id(sample_dir, "documents", "text")
    start = 0
    for row, doc_id in zip(
        sorted(stored_token_ids(spark, sample_dir).collect()),
        sorted(texts),
        strict=True,
    ):
        ids = np.array([*encode(texts[doc_id]), 0], "<u4")
        assert tuple(row) == (doc_id, start, len(ids), zlib.crc32(ids))
        start += len(ids)
