"""Encode text to token ids using a vocabulary file from the ``tokenizers`` library."""

from __future__ import annotations

import json
import os
from functools import cached_property
from itertools import batched, chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer, pre_tokenizers

from reelmart.llm.arrays import (
    from_list_array,
    list_sums,
    lengths_to_offsets,
    concat_ranges,
    to_list_array,
)
from reelmart.llm.words import TokenizedTexts, split_before, text_bytes

DEFAULT_TOKENIZER = "byte_bpe_50k.json"

_CACHED_PARTS = 600_000

# Matches parts that the byte-level pre-tokenizer would not split: Latin letters with an optional leading space.
_PLAIN_WORD = "^ ?[A-Za-zÀ-ÖØ-öø-ɏ]+$"
# Plain words are NUL-terminated and encoded in batches. This symbol represents NUL in a byte-level vocabulary.
_ZERO_BYTE = "Ā"
_WORDS_PER_CALL = 128


def tokenizer_path(file: str) -> Path:
    """Return ``file`` as a path, resolving a bare filename against the ``TOKENIZER_DIR`` environment variable."""
    return (
        Path(file) if os.path.dirname(file) else Path(os.environ["TOKENIZER_DIR"], file)
    )


class Encoder:
    """Produces the same ids as ``Tokenizer.encode(text, add_special_tokens=False)``, but caches frequent words.

    A byte-level tokenizer never merges across word boundaries, so texts are split there and the ids of each part
    are cached. Other tokenizers receive whole texts. Broadcast the encoder so that each Python worker reuses its
    cache across tasks.
    """

    def __init__(self, file: str = DEFAULT_TOKENIZER):
        self._definition = tokenizer_path(file).read_text(encoding="utf-8")
        config = json.loads(self._definition)
        pre_tokenizer = config["pre_tokenizer"] or {}
        model = config["model"]
        self._can_cut = (
            config["normalizer"] is None
            and pre_tokenizer.get("type") == "ByteLevel"
            and pre_tokenizer.get("use_regex", True)
            and not pre_tokenizer["add_prefix_space"]
            and not any(
                map(
                    model.get,
                    (
                        "ignore_merges",
                        "continuing_subword_prefix",
                        "end_of_word_suffix",
                    ),
                )
            )
            and [token for token in model["vocab"] if _ZERO_BYTE in token]
            == [_ZERO_BYTE]
        )
        self._added_tokens = [token["content"] for token in config["added_tokens"]]
        self._known = pa.array([], pa.large_string())
        self._known_ids = pa.array([], pa.list_(pa.int32()))
        self._was_reused = np.zeros(0, bool)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids and per-text offsets. Null texts produce no ids."""
        parts = self._parts(texts)
        ids, offsets = from_list_array(self._ids_of(parts.vocabulary))
        lengths = np.diff(offsets)[parts.codes]
        return ids[concat_ranges(offsets[parts.codes], lengths)], lengths_to_offsets(
            list_sums(lengths, parts.offsets)
        )

    def count(self, texts: pa.Array) -> np.ndarray:
        """Return the token count of each text."""
        parts = self._parts(texts)
        return list_sums(
            self._ids_of(parts.vocabulary).value_lengths().to_numpy()[parts.codes],
            parts.offsets,
        )

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        # Disable parallelism by default because Spark allocates one core per task.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    def _parts(self, texts: pa.Array) -> TokenizedTexts:
        """Split texts into parts that can be encoded independently.

        Splits occur after an ASCII letter followed by an ASCII non-letter, and before a space followed by a
        visible ASCII character.
        """
        data, offsets = text_bytes(texts)
        is_boundary = np.zeros(len(data), bool)
        if self._can_cut:
            is_letter = (data | 0x20) - ord("a") < 26
            is_boundary[1:] = is_letter[:-1] & ~is_letter[1:] & (data[1:] < 0x80)
            is_boundary[:-1] |= (data[:-1] == ord(" ")) & (
                data[1:] - ord("!") <= ord("~") - ord("!")
            )
            for token in self._added_tokens:
                has_token = (
                    pc.match_substring(texts, token)
                    .fill_null(False)
                    .to_numpy(zero_copy_only=False)
                )
                is_boundary[
                    concat_ranges(offsets[:-1][has_token], np.diff(offsets)[has_token])
                ] = False
        return split_before(data, offsets, is_boundary)

    def _ids_of(self, parts: pa.Array) -> pa.ListArray:
        part_idx = pc.index_in(self._known, parts).fill_null(-1).to_numpy()
        is_hit = part_idx >= 0
        cache_idx = np.full(len(parts), -1)
        cache_idx[part_idx[is_hit]] = np.flatnonzero(is_hit)

        is_plain = pc.match_substring_regex(
            parts.filter(cache_idx < 0), _PLAIN_WORD
        ).to_numpy(zero_copy_only=False)
        is_plain = is_plain & self._can_cut
        miss_idx = np.flatnonzero(cache_idx < 0)
        plain_idx = miss_idx[is_plain]
        other_idx = miss_idx[~is_plain]
        cache_idx[np.concatenate((plain_idx, other_idx))] = len(
            self._known
        ) + np.arange(len(miss_idx))
        words = parts.take(plain_idx)
        other_parts = parts.take(other_idx)
        self._known = pa.concat_arrays([self._known, words, other_parts])
        self._known_ids = pa.concat_arrays(
            [self._known_ids, self._encode_words(words), self._encode_each(other_parts)]
        )
        self._was_reused = np.append(
            self._was_reused | is_hit, np.zeros(len(miss_idx), bool)
        )
        ids = self._known_ids.take(cache_idx)
        if len(self._known) > _CACHED_PARTS or self._known.nbytes > 32 * _CACHED_PARTS:
            self._known = self._known.filter(self._was_reused)
            self._known_ids = self._known_ids.filter(self._was_reused)
            self._was_reused = np.zeros(len(self._known), bool)
        return ids

    def _encode_each(self, parts: pa.Array) -> pa.ListArray:
        encodings = self._tokenizer.encode_batch_fast(
            parts.to_pylist(), add_special_tokens=False
        )
        return pa.array([encoding.ids for encoding in encodings], self._known_ids.type)

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        word_tokenizer = Tokenizer(self._tokenizer.model)
        word_tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(
            add_prefix_space=False, use_regex=False
        )
        strings = words.to_numpy(zero_copy_only=False).tolist()
        inputs = [
            "\0".join(batch) + "\0" for batch in batched(strings, _WORDS_PER_CALL)
        ]
        encodings = word_tokenizer.encode_batch_fast(inputs, add_special_tokens=False)
        ids = np.fromiter(
            chain.from_iterable(encoding.ids for encoding in encodings), np.int32
        )
        is_terminator = ids == word_tokenizer.token_to_id(_ZERO_BYTE)
        return to_list_array(
            ids[~is_terminator],
            np.append(0, np.flatnonzero(is_terminator) - np.arange(len(strings))),
        )
