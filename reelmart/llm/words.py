"""Vectorized tokenization of text batches, without creating a Python object per token."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from reelmart.llm.arrays import lengths_to_offsets, concat_ranges

# A word is a sequence of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Two independent odd multipliers for polynomial hashes modulo 2**64.
HASH_BASES = (0x9E3779B97F4A7C15, 0xD1342543DE82EF95)


class TokenizedTexts(NamedTuple):
    """Dictionary-encoded tokens. Text ``i`` has the tokens ``vocabulary[codes[offsets[i]:offsets[i + 1]]]``."""

    vocabulary: pa.Array
    codes: np.ndarray
    offsets: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        """The number of tokens in each text."""
        return np.diff(self.offsets)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of every token in the batch."""
        return hash_strings(self.vocabulary)[self.codes]


def split_words(texts: pa.Array) -> TokenizedTexts:
    """Split texts on ASCII whitespace, without normalization. Null text yields no tokens."""
    data, offsets = text_bytes(texts)
    return _extract_runs(data, offsets, ~whitespace_mask(data))


def split_terms(texts: pa.Array) -> TokenizedTexts:
    """Split texts into lowercase tokens of letters, combining marks and digits. Null text yields no tokens."""
    data, offsets = text_bytes(
        pc.utf8_lower(pc.replace_substring_regex(texts, r"[^\x00-\x7F\pL\pM\pN]", " "))
    )
    return _extract_runs(
        data, offsets, (data - ord("a") < 26) | (data - ord("0") < 10) | (data >= 0x80)
    )


def whitespace_mask(data: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the ASCII whitespace bytes."""
    return (data == 0x20) | (data - 0x09 <= 0x0D - 0x09)


def split_before(
    data: np.ndarray, offsets: np.ndarray, split_mask: np.ndarray
) -> TokenizedTexts:
    """Split texts before each byte marked in ``split_mask``, preserving all bytes."""
    is_boundary = np.append(split_mask, True)
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return _dictionary_encode(data, boundaries, np.searchsorted(boundaries, offsets))


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes of all texts and their offsets. Null is treated as empty."""
    raw = texts.cast(pa.large_binary()).fill_null(b"")
    offsets = np.frombuffer(raw.buffers()[1], np.int64, len(raw) + 1, raw.offset * 8)
    return (
        np.frombuffer(raw.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_strings(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a string array from bytes and offsets. The inverse of :func:`text_bytes`."""
    return pa.LargeStringArray.from_buffers(
        len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(data)
    )


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each string."""
    raw = strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, raw), np.uint64, len(raw))


def hash_ngrams(
    hashes: np.ndarray, offsets: np.ndarray, n: int, base: int = HASH_BASES[0]
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash of every n-gram within each text, and the offsets of each text's hashes."""
    ngram_hashes = hashes[: max(len(hashes) - n + 1, 0)].copy()
    for shift in range(1, n):
        ngram_hashes *= np.uint64(base)
        ngram_hashes += hashes[shift : shift + len(ngram_hashes)]
    counts = np.maximum(np.diff(offsets) - n + 1, 0)
    return ngram_hashes[concat_ranges(offsets[:-1], counts)], lengths_to_offsets(counts)


def _extract_runs(
    data: np.ndarray, offsets: np.ndarray, in_token: np.ndarray
) -> TokenizedTexts:
    prev_in_token = np.concatenate(([False], in_token))
    prev_in_token[offsets] = False
    is_start = in_token & ~prev_in_token[:-1]
    token_bytes = data[in_token]
    boundaries = np.append(np.flatnonzero(is_start[in_token]), len(token_bytes))
    return _dictionary_encode(
        token_bytes, boundaries, np.searchsorted(np.flatnonzero(is_start), offsets)
    )


def _dictionary_encode(
    data: np.ndarray, boundaries: np.ndarray, offsets: np.ndarray
) -> TokenizedTexts:
    encoded = to_strings(data, boundaries).dictionary_encode()
    return TokenizedTexts(
        encoded.dictionary, encoded.indices.to_numpy().astype(np.int64), offsets
    )
