"""Document fingerprinting by winnowing (Schleimer, Wilkerson and Aiken, 2003), as native Spark SQL expressions.

Text is split into lowercase tokens, words by default, so spacing and punctuation are ignored. Every k-gram is
hashed, and the minimum of every ``window`` consecutive hashes is kept with its position. Two texts that share
``window + k - 1`` consecutive tokens are therefore guaranteed to share a fingerprint in that span.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_distinct,
    array_intersect,
    array_join,
    array_union,
    coalesce,
    col,
    concat_ws,
    element_at,
    flatten,
    greatest,
    inline,
    least,
    lit,
    lower,
    pmod,
    regexp_extract_all,
    sequence,
    size,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
    zip_with,
)

from reelmart.operators.joins import skew_aware_join

# A kana or Han character, or up to 16 letters and digits. Pass "(?s)." for character-level winnowing.
WORD_UNITS = r"[\x{3040}-\x{30FF}\x{3400}-\x{9FFF}]|[\p{L}\p{M}\p{N}]{1,16}"
# Fallback pattern for texts with no tokens, so that symbol-only texts do not all get the same fingerprints.
_NON_WHITESPACE = r"\S"

# Karp-Rabin hashes modulo a 40-bit prime. The base and token codes stay below 2**22, so no step overflows 64 bits.
MODULUS = 2**40 - 87
BASE = 3_141_601
UNIT_CODES = 2**22 - 3

# Appending to a SQL array copies it, so the rolling hash restarts after this many hashes.
_ROLL = 16


def fingerprint_documents(
    docs: DataFrame, k: int = 3, window: int = 4, token_pattern: str = WORD_UNITS
) -> DataFrame:
    """Add ``fingerprints`` by applying :func:`winnow` to each row's full ``text``. Requires no shuffle."""
    return docs.withColumn(
        "fingerprints", winnow(col("text"), k, window, token_pattern)
    )


def winnow(
    text: Column, k: int = 3, window: int = 4, token_pattern: str = WORD_UNITS
) -> Column:
    """Return a text's fingerprints in order, as structs of ``position`` (zero-based token index) and ``hash``.

    Ties within a window go to the rightmost hash. A text shorter than one k-gram or one window has a single
    fingerprint. A text with no tokens is split into characters, so only null or blank text has no fingerprints.
    """
    if k < 1 or window < 1:
        raise ValueError("k and window are at least 1")
    lowered = lower(coalesce(text.cast("string"), lit("")))
    matched_tokens, char_tokens = (
        regexp_extract_all(lowered, lit(pattern), 0)
        for pattern in (token_pattern, _NON_WHITESPACE)
    )
    tokens = _evaluate_once(
        matched_tokens, lambda arr: when(size(arr) > 0, arr).otherwise(char_tokens)
    )
    codes = transform(tokens, lambda token: pmod(xxhash64(token), lit(UNIT_CODES)) + 1)

    def select_fingerprints(hashes: Column) -> Column:
        positions = array_distinct(_rightmost_minima(hashes, window))
        return transform(
            positions,
            lambda pos: struct(pos.alias("position"), hashes[pos].alias("hash")),
        )

    fingerprints = _evaluate_once(
        codes,
        lambda arr: when(
            size(arr) > 0, _evaluate_once(_rolling_hashes(arr, k), select_fingerprints)
        ),
    )
    return coalesce(fingerprints, array())


def fingerprint_similarity(left: Column, right: Column) -> Column:
    """Return the Jaccard similarity of two texts' fingerprint hashes, or 1 if both are empty."""
    intersection = array_intersect(left["hash"], right["hash"])
    union = array_union(left["hash"], right["hash"])
    return coalesce(try_divide(size(intersection), size(union)), lit(1.0))


def find_shared_fingerprints(docs: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``position`` and ``hash`` for every fingerprint whose hash occurs in multiple documents.

    ``first_doc_id`` is the smallest id with that hash, so a shared passage yields one row per document.
    """
    fingerprints = docs.select("doc_id", inline("fingerprints"))
    doc_id_ranges = fingerprints.groupBy("hash").agg(
        F.min("doc_id").alias("first_doc_id"), F.max("doc_id").alias("last_doc_id")
    )
    shared = skew_aware_join(
        fingerprints, doc_id_ranges.filter("first_doc_id < last_doc_id"), ["hash"]
    )
    return shared.select("doc_id", "position", "hash", "first_doc_id")


def format_fingerprints(fingerprints: Column) -> Column:
    """Format fingerprints as space-separated ``position:hash`` pairs, with hashes in hexadecimal."""
    formatted = transform(
        fingerprints,
        lambda fp: concat_ws(":", fp["position"].cast("string"), F.hex(fp["hash"])),
    )
    return array_join(formatted, " ")


def _rolling_hashes(codes: Column, k: int) -> Column:
    """Compute each k-gram hash from the previous one by removing the outgoing code and adding the incoming one."""
    last_start = greatest(size(codes) - k, lit(0))
    weight = MODULUS - pow(BASE, k, MODULUS)
    deltas = zip_with(
        F.slice(codes, 1, last_start),
        F.slice(codes, k + 1, last_start),
        lambda outgoing, incoming: outgoing * weight + incoming,
    )

    def append_next_hash(hashes: Column, delta: Column) -> Column:
        return array_append(hashes, (element_at(hashes, -1) * BASE + delta) % MODULUS)

    def hash_block(start: Column, all_deltas: Column) -> Column:
        first_hash = aggregate(
            F.slice(codes, start + 1, k),
            lit(0).cast("long"),
            lambda acc, code: (acc * BASE + code) % MODULUS,
        )
        return aggregate(
            F.slice(all_deltas, start + 1, _ROLL - 1),
            array(first_hash),
            append_next_hash,
        )

    block_starts = sequence(lit(0), last_start, lit(_ROLL))
    return _evaluate_once(
        deltas,
        lambda arr: flatten(
            transform(block_starts, lambda start: hash_block(start, arr))
        ),
    )


def _rightmost_minima(hashes: Column, window: int) -> Column:
    """Return the position of each sliding window's minimum, computed by merging progressively wider spans.

    Each span is represented by its minimum ``hash * window - offset``, so ties go to the rightmost hash.
    """
    minima = transform(hashes, lambda h: h * window)
    width = 1
    while width < window:
        shift = min(width, window - width)
        minima = _widen_minima(minima, shift)
        width = width + shift
    window_minima = F.slice(minima, 1, greatest(size(hashes) - window + 1, lit(1)))
    return transform(
        window_minima,
        lambda encoded, start: start + pmod(-encoded, lit(window)).cast("int"),
    )


def _widen_minima(minima: Column, shift: int) -> Column:
    def merge_spans(spans: Column) -> Column:
        shifted = F.slice(spans, shift + 1, size(spans))
        return zip_with(spans, shifted, lambda left, right: least(left, right - shift))

    return _evaluate_once(minima, merge_spans)


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once. Spark would re-evaluate it for each reference in a lambda."""
    return transform(array(value), func)[0]
