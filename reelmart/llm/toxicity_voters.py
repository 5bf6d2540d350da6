"""Lexicon and regex labeling functions for toxicity, and lexicon induction from labeled texts.

A lexicon is a set of *cues*: hashes of whole words or of stems (byte prefixes of a word). A word or stem that is
*dense* (frequent) in a text yields a second cue, since some terms are only abusive when repeated.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, size

from reelmart.llm.arrays import (
    find_sorted,
    from_list_array,
    list_sums,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    splitmix64,
    to_list_array,
    value_counts,
)
from reelmart.llm.corpus import map_chunks, make_text_udf, workspace
from reelmart.llm.words import hash_strings, split_terms, text_bytes

# Common abusive English words, by category.
WORD_LISTS = {
    "insults": "cretin dimwit dumbass halfwit idiot idiots imbecile jerk loser losers moron morons scum scumbag",
    "contempt": "brainless despicable disgusting idiotic pathetic repulsive stupid vile worthless",
    "name_calling": "clown clowns creep filth freak parasite trash vermin",
    "profanity": "asshole bastard bitch bullshit dickhead fuck fucked fucker fucking shit shitty",
}

# Hostile phrases, and profanity obfuscated to evade word lists.
PATTERNS = {
    "direct_attack": r"\byou(?:'re| are)? (?:such )?(?:an? )?(?:idiot|moron|loser|clown|fool|stupid|dumb|pathetic)\b",
    "threat": r"\b(?:kill yourself|(?:will|gonna|going to) (?:kill|hurt) you|(?:hope you|you should) die)\b",
    "dismissal": r"\b(?:shut up|go to hell|screw you|piss off|nobody likes you)\b",
    "masked_swearing": r"\b(?:f[*@#]+c?k|sh[*!1]t|b[*!1]tch|a[$*]{2}hole|[i1]d[1!][o0]t|idi0t|m0r[o0]n|stup[1!]d)",
}

_STEM_BYTES = range(3, 13)
# Matches are dense if there are two or more and they make up at least this fraction of the words.
_DENSE_SHARE = 0.005

# Number of candidate cues collected to the driver per pass. Does not affect the resulting lexicons.
_CUES_PER_PASS = 20_000
_FEWEST_TEXTS = 3
# Per induced lexicon: (whole words only, minimum fraction of texts containing a cue that must be toxic).
_INDUCED = {
    "learned_words": (True, 0.85),
    "learned_stems": (False, 0.85),
    "suspect_stems": (False, 0.5),
}


class Cues(NamedTuple):
    """Cues for a batch of texts, with their occurrence ``counts``.

    Text ``i`` has the cues ``hashes[codes[offsets[i]:offsets[i + 1]]]``. Word hashes are odd, stem hashes even.
    """

    hashes: np.ndarray
    codes: np.ndarray
    counts: np.ndarray
    offsets: np.ndarray
    n_words: np.ndarray

    def within(self, lexicon: np.ndarray) -> np.ndarray:
        """Return the index in the sorted ``lexicon`` of every cue of every text, or -1 if absent."""
        prefilter = np.zeros(1 << 16, bool)
        prefilter[lexicon & 0xFFFF] = True
        indices = np.full(len(self.hashes), -1)
        candidates = np.flatnonzero(prefilter[self.hashes & 0xFFFF])
        indices[candidates] = find_sorted(lexicon, self.hashes[candidates])
        return indices[self.codes]


class LabelingFunctions(NamedTuple):
    """Named lexicons and regexes. Each lexicon provides two labeling functions: any match and dense matches."""

    lexicons: Mapping[str, np.ndarray]
    patterns: Mapping[str, str]

    @property
    def names(self) -> list[str]:
        """The name of each labeling function."""
        return [
            *(name + suffix for name in self.lexicons for suffix in ("", "_dense")),
            *self.patterns,
        ]

    def vote(self, texts: pa.Array, cues: Cues) -> np.ndarray:
        """Return the vote matrix (texts by labeling functions), with 1 for toxic and 0 for abstain."""
        votes = []
        for lexicon in self.lexicons.values():
            match_counts = list_sums(
                cues.counts * (cues.within(lexicon) >= 0), cues.offsets
            )
            votes += [match_counts > 0, _is_dense(match_counts, cues.n_words)]
        for pattern in self.patterns.values():
            matches = pc.match_substring_regex(texts, pattern, ignore_case=True)
            votes.append(matches.fill_null(False).to_numpy(zero_copy_only=False))
        return np.stack(votes, axis=1).astype(np.int64)


def build_word_lexicon(words: str) -> np.ndarray:
    """Build a sorted lexicon from the whole words in a string."""
    return np.sort(
        hash_strings(split_terms(pa.array([words])).vocabulary).view(np.int64) | 1
    )


def extract_cues(texts: pa.Array) -> Cues:
    """Extract the word and stem cues of each text."""
    terms = split_terms(texts)
    data, offsets = text_bytes(terms.vocabulary)
    lengths = np.diff(offsets)
    cues_per_word = 1 + np.clip(lengths - _STEM_BYTES[0] + 1, 0, len(_STEM_BYTES))
    cue_offsets = lengths_to_offsets(cues_per_word)
    hashes = np.empty(cue_offsets[-1], np.int64)
    hashes[cue_offsets[:-1]] = hash_strings(terms.vocabulary).view(np.int64) | 1
    word_ids = np.arange(len(lengths))
    state = np.zeros(len(lengths), np.uint64)
    for prefix_len in range(1, _STEM_BYTES[-1] + 1):
        is_long_enough = lengths[word_ids] >= prefix_len
        word_ids = word_ids[is_long_enough]
        state = splitmix64(
            state[is_long_enough] + data[offsets[word_ids] + prefix_len - 1]
        )
        if prefix_len in _STEM_BYTES:
            hashes[cue_offsets[word_ids] + 1 + prefix_len - _STEM_BYTES[0]] = (
                state.view(np.int64) & ~1
            )
    encoded = pa.array(hashes).dictionary_encode()

    cues_per_token = cues_per_word[terms.codes]
    codes = encoded.indices.to_numpy()[
        concat_ranges(cue_offsets[terms.codes], cues_per_token)
    ]
    keys, counts = value_counts(
        np.repeat(np.arange(len(texts)) << 32, list_sums(cues_per_token, terms.offsets))
        | codes
    )
    hashes = encoded.dictionary.to_numpy()
    codes = keys & 0xFFFFFFFF
    dense_indices = np.flatnonzero(_is_dense(counts, terms.counts[keys >> 32]))
    dense_hashes, dense_codes = np.unique(
        hashes[codes[dense_indices]] ^ 2, return_inverse=True
    )
    text_offsets = np.searchsorted(keys, np.arange(len(texts) + 1) << 32)
    return Cues(
        np.append(hashes, dense_hashes),
        np.insert(codes, dense_indices, len(hashes) + dense_codes),
        np.insert(counts, dense_indices, counts[dense_indices]),
        text_offsets + np.searchsorted(dense_indices, text_offsets),
        terms.counts,
    )


def fit_lexicons(
    labeled_texts: DataFrame, word_lists: Mapping[str, str], chunk_bytes: int
) -> dict[str, np.ndarray]:
    """Fit lexicons that flag the texts with ``toxic`` = 1 in a bounded labeled sample.

    Some lexicons are induced from the data, in any language. The rest are the word lists, minus words that occur
    mostly in clean texts, for example because the same spelling is harmless in another language.
    """
    seed_lexicons = {
        name: build_word_lexicon(words) for name, words in word_lists.items()
    }
    is_seed = col("cue").isin(
        [cue for lexicon in seed_lexicons.values() for cue in lexicon.tolist()]
    )
    is_harmless = is_seed & expr(f"clean >= {_FEWEST_TEXTS} AND clean > toxic")
    with workspace(labeled_texts.sparkSession) as stage:
        cue_counts = stage(
            _count_cues_by_label(labeled_texts).filter(
                is_harmless | expr(f"toxic >= {_FEWEST_TEXTS} AND toxic >= clean")
            )
        )
        harmless_cues = cue_counts.filter(is_harmless).toArrow()["cue"].to_numpy()
        toxic_texts = labeled_texts.filter("toxic = 1")
        word_counts = cue_counts.filter("cue & 1 = 1")
        return {
            name: np.setdiff1d(lexicon, harmless_cues)
            for name, lexicon in seed_lexicons.items()
        } | {
            name: _induce_lexicon(
                toxic_texts,
                word_counts if words_only else cue_counts,
                min_precision,
                chunk_bytes,
            )
            for name, (words_only, min_precision) in _INDUCED.items()
        }


def _is_dense(match_counts: np.ndarray, n_words: np.ndarray) -> np.ndarray:
    return (match_counts > 1) & (match_counts >= _DENSE_SHARE * n_words)


def _count_cues_by_label(labeled_texts: DataFrame) -> DataFrame:
    """Count the ``toxic`` and ``clean`` texts that contain each ``cue``."""

    def count_cues(chunk: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        cues = extract_cues(chunk["text"])
        is_toxic = np.repeat(chunk["toxic"].to_numpy() == 1, np.diff(cues.offsets))
        n_texts, n_toxic = (
            np.bincount(codes, minlength=len(cues.hashes))
            for codes in (cues.codes, cues.codes[is_toxic])
        )
        yield pa.record_batch({"cue": cues.hashes, "texts": n_texts, "toxic": n_toxic})

    partial_counts = map_chunks(
        labeled_texts, count_cues, "cue long, texts long, toxic long"
    ).groupBy("cue")
    return partial_counts.agg(
        F.sum("toxic").alias("toxic"), (F.sum("texts") - F.sum("toxic")).alias("clean")
    )


def _induce_lexicon(
    toxic: DataFrame, cue_counts: DataFrame, min_precision: float, chunk_bytes: int
) -> np.ndarray:
    """Build a lexicon by greedily selecting the cue in ``cue_counts`` with the highest marginal gain.

    Each pass collects the top cues and selects from them while they outrank the best uncollected cue, whose gain
    can only decrease. All cues are then recounted over the uncovered toxic texts, until none has enough gain.
    """
    costs = cue_counts.withColumn(
        "cost", col("clean") * min_precision / (1 - min_precision)
    )
    lexicon = np.empty(0, np.int64)
    uncovered = toxic
    current_counts = costs
    while True:
        eligible = current_counts.withColumn("gain", expr("toxic - cost")).filter(
            col("gain") >= _FEWEST_TEXTS
        )
        top_cues = (
            eligible.orderBy(desc("gain"), "cue").limit(_CUES_PER_PASS + 1).toArrow()
        )
        if not len(top_cues):
            return lexicon
        batch = top_cues[:_CUES_PER_PASS].sort_by("cue")
        next_best = top_cues[_CUES_PER_PASS:].to_pylist()
        candidates = batch["cue"].to_numpy()
        cue_indices, offsets = from_list_array(
            uncovered.select(_match_lexicon(candidates, chunk_bytes))
            .toArrow()[0]
            .combine_chunks()
        )
        for index, gain in _greedy_set_cover(
            cue_indices, offsets, batch["cost"].to_numpy()
        ):
            if next_best and (-gain, candidates[index]) > (
                -next_best[0]["gain"],
                next_best[0]["cue"],
            ):
                break
            lexicon = np.union1d(lexicon, candidates[[index]])
        if not next_best:
            return lexicon
        uncovered = toxic.filter(size(_match_lexicon(lexicon, chunk_bytes)) == 0)
        current_counts = _count_cues_by_label(uncovered).join(
            costs.select("cue", "cost"), "cue"
        )


def _match_lexicon(lexicon: np.ndarray, chunk_bytes: int) -> Column:
    """Return the indices in the sorted ``lexicon`` of the cues found in each row's ``text``."""

    def find_matches(texts: pa.Array) -> pa.Array:
        cues = extract_cues(texts)
        indices = cues.within(lexicon)
        return to_list_array(
            indices[indices >= 0].astype(np.int32),
            lengths_to_offsets(indices >= 0)[cues.offsets],
        )

    return make_text_udf(find_matches, "array<int>", chunk_bytes)(col("text"))


def _greedy_set_cover(
    cue_indices: np.ndarray, offsets: np.ndarray, costs: np.ndarray
) -> Iterator[tuple[int, float]]:
    """Greedily select cues that cover the remaining toxic texts, yielding each cue's index and marginal gain.

    This avoids selecting harmless words from a heavily duplicated toxic text: its abusive cue covers all copies first.
    """
    text_indices = parent_indices(np.diff(offsets))
    while len(cue_indices):
        gain = np.bincount(cue_indices, minlength=len(costs)) - costs
        if gain.max() < _FEWEST_TEXTS:
            break
        yield gain.argmax(), gain.max()
        is_uncovered = ~np.isin(
            text_indices, text_indices[cue_indices == gain.argmax()], kind="table"
        )
        cue_indices = cue_indices[is_uncovered]
        text_indices = text_indices[is_uncovered]
