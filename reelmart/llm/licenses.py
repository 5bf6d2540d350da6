"""Detect licence statements with a trained paragraph classifier and confirm them by template matching.

The classifier is a sparse logistic regression on the word n-grams of a paragraph. Its classes are the licence
families, non-licence text and grants of an *unknown* family. Probabilities are calibrated on a holdout set.
"""

from __future__ import annotations

import random
import string
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_distinct, array_sort, col, get, pmod, xxhash64

from reelmart.llm.arrays import (
    find_sorted,
    lengths_to_offsets,
    parent_indices,
    to_list_array,
    value_counts,
)
from reelmart.llm.corpus import (
    sample_by_hash,
    broadcast_with_code,
    spread,
    make_text_udf,
)
from reelmart.llm.license_templates import (
    GRANT_TEMPLATES,
    MENTION_TEMPLATES,
    LICENSE_NAMES,
    NEGATIVE_EXAMPLES,
    build_templates,
)
from reelmart.llm.linear import SparseRows, fit_ftrl
from reelmart.llm.words import TokenizedTexts, split_terms

UNKNOWN = "unknown"

_NO_LICENSE = "none"
_MAX_NGRAM = 3
_EXAMPLES_PER_CLASS = 250
_FINDINGS_SCHEMA = "array<struct<paragraph: long, family: string, predicted: string, probability: double, similarity: double>>"


class _Ngrams(NamedTuple):
    """N-gram occurrences: n-gram ``i`` has the id ``keys[i]`` and spans lines ``first[i]`` to ``last[i]``."""

    first: np.ndarray
    last: np.ndarray
    keys: np.ndarray


class LicenseClassifier:
    """Paragraph classifier trained on augmented templates, with ``background`` as context and negative examples."""

    def __init__(
        self,
        background: Sequence[str] = (),
        min_probability: float = 0.5,
        min_similarity: float = 0.7,
    ):
        self._min_probability = min_probability
        self._min_similarity = min_similarity
        families, templates = zip(
            *build_templates(),
            *[(UNKNOWN, grant.format("")) for grant in GRANT_TEMPLATES],
        )
        self.classes = [_NO_LICENSE, *sorted(set(families))]
        self._unknown = self.classes.index(UNKNOWN)
        tokenized = split_terms(
            pa.array([*templates, *MENTION_TEMPLATES, *NEGATIVE_EXAMPLES])
        )
        self._words = tokenized.vocabulary
        first, last, keys = self._gram_keys(tokenized)
        self._grams = np.unique(keys[first == last])

        # Represent each template as normalised n-gram weights, down-weighting n-grams shared by many families.
        self._family_of = np.array([self.classes.index(family) for family in families])
        has_ngram = self._table(self._features(pa.array(templates)))
        family_counts = sum(
            has_ngram[self._family_of == family].any(axis=0)
            for family in set(self._family_of)
        )
        weights = has_ngram / np.maximum(family_counts, 1)
        self._templates = weights / weights.sum(axis=1, keepdims=True)

        similarities = self._similarities(
            self._features(pa.array(background, pa.string()))
        ).max(axis=1)
        negatives = [
            paragraph
            for paragraph, score in zip(background, similarities)
            if score < min_similarity / 2
        ]
        class_names, texts = zip(
            *_generate_examples(
                [*negatives, *NEGATIVE_EXAMPLES], self._words.to_pylist()
            )
        )
        rows = self._features(pa.array(texts))
        labels = np.array([self.classes.index(name) for name in class_names])
        is_holdout = np.arange(len(labels)) % 5 == 4
        train_idx = np.flatnonzero(~is_holdout)
        holdout_idx = np.flatnonzero(is_holdout)
        targets = np.eye(len(self.classes))[labels[train_idx]]
        model = fit_ftrl(
            rows.take(train_idx),
            targets,
            len(self._grams),
            rate=0.3,
            l1=0.1,
            l2=0.05,
            epochs=4,
        )
        self.model = model.calibrated(rows.take(holdout_idx), labels[holdout_idx])

    def findings(self, texts: pa.Array) -> pa.ListArray:
        """Return each text's paragraphs that state a licence with probability above 0.5 and match a template.

        Texts are classified in three passes: single lines, lines joined where a template phrase spans the break,
        and blocks between blank lines. The finer passes distinguish notices that have no blank line between them.
        """
        split = pc.split_pattern(texts.fill_null(""), "\n")
        lines = split.flatten()
        offsets = lengths_to_offsets(split.value_lengths().to_numpy())
        terms = split_terms(lines)
        ngrams = self._known_grams(terms)
        matches = self._classify(ngrams, np.arange(len(lines)))

        is_continuation = (terms.counts > 0) & np.roll(terms.counts > 0, 1)
        is_continuation[offsets[:-1]] = False
        starts_sentence = np.roll(
            pc.match_substring_regex(lines, r"[.!?]\s*$").to_numpy(
                zero_copy_only=False
            ),
            1,
        )
        continues_phrase = np.isin(
            np.arange(len(lines)), ngrams.last[ngrams.first < ngrams.last]
        )
        run_ids = (
            np.cumsum(~(is_continuation & continues_phrase & ~starts_sentence)) - 1
        )
        run_matches = self._classify(ngrams, run_ids)
        # Drop grants classified as unknown only because a line break separates them from the licence name.
        is_fragment = (matches["family"] == self._unknown) & self._is_named(
            run_matches, run_ids
        )[matches["line"]]
        matches = self._merged(matches[~is_fragment], run_matches, run_ids)

        # Keep a complete notice in its own block so its grant is not attributed to a licence only mentioned nearby.
        has_family = self._is_named(matches, run_ids)
        block_ids = (
            np.cumsum(
                ~is_continuation
                | starts_sentence & (has_family | np.roll(has_family, 1))
            )
            - 1
        )
        matches = self._merged(matches, self._classify(ngrams, block_ids), block_ids)

        class_names = pa.array(self.classes)
        fields = {
            "paragraph": matches["line"]
            - offsets[np.searchsorted(offsets, matches["line"], "right") - 1],
            "family": class_names.take(matches["family"]),
            "predicted": class_names.take(matches["predicted"]),
            "probability": matches["probability"],
            "similarity": matches["similarity"].round(6),
        }
        return to_list_array(
            pa.record_batch(fields).to_struct_array(),
            np.searchsorted(matches["line"], offsets),
        )

    def _classify(self, ngrams: _Ngrams, paragraph_ids: np.ndarray) -> np.ndarray:
        """Return one record per licence paragraph, with its first ``line``, given each line's paragraph id."""
        rows = _build_features(ngrams, paragraph_ids)
        probabilities = self.model.probabilities(rows)
        candidates = np.flatnonzero(probabilities[:, 0] < 0.5)
        predicted = 1 + probabilities[candidates, 1:].argmax(axis=1)
        probability = probabilities[candidates, predicted]
        similarities = self._similarities(rows.take(candidates))
        similarity = (similarities * (self._family_of == predicted[:, None])).max(
            axis=1
        )
        is_confirmed = (probability >= self._min_probability) & (
            similarity >= self._min_similarity
        )
        has_template = similarities.max(axis=1) >= self._min_similarity

        family = np.where(is_confirmed, predicted, self._unknown)
        fields = (
            np.searchsorted(paragraph_ids, candidates),
            family,
            predicted,
            probability,
            similarity,
        )
        return np.rec.fromarrays(
            fields, names="line,family,predicted,probability,similarity"
        )[has_template]

    def _is_named(self, matches: np.ndarray, paragraph_ids: np.ndarray) -> np.ndarray:
        """Return a mask of the lines whose paragraph has a match of a known family."""
        return np.isin(
            paragraph_ids,
            paragraph_ids[matches["line"][matches["family"] != self._unknown]],
        )

    def _merged(
        self, fine: np.ndarray, coarse: np.ndarray, paragraph_ids: np.ndarray
    ) -> np.ndarray:
        """Merge the ``fine`` matches with the ``coarse`` matches that add information, sorted by line."""
        fine_ids = paragraph_ids[fine["line"]]
        coarse_ids = paragraph_ids[coarse["line"]]
        n_classes = len(self.classes)
        is_duplicate = np.isin(
            coarse_ids * n_classes + coarse["family"],
            fine_ids * n_classes + fine["family"],
        )
        is_less_specific = (coarse["family"] == self._unknown) & np.isin(
            coarse_ids, fine_ids
        )
        return np.sort(
            np.concatenate((fine, coarse[~is_duplicate & ~is_less_specific])),
            order="line",
        )

    def _similarities(self, rows: SparseRows) -> np.ndarray:
        """Return the weighted fraction of each template's n-grams that each paragraph contains."""
        return self._table(rows) @ self._templates.T

    def _table(self, rows: SparseRows) -> np.ndarray:
        dense = np.zeros((len(rows.offsets) - 1, len(self._grams)))
        dense[parent_indices(np.diff(rows.offsets)), rows.features] = 1
        return dense

    def _features(self, paragraphs: pa.Array) -> SparseRows:
        return _build_features(
            self._known_grams(split_terms(paragraphs)), np.arange(len(paragraphs))
        )

    def _known_grams(self, lines: TokenizedTexts) -> _Ngrams:
        """Return the in-vocabulary n-grams, keyed by feature index."""
        first, last, keys = self._gram_keys(lines)
        features = find_sorted(self._grams, keys)
        return _Ngrams(*(column[features >= 0] for column in (first, last, features)))

    def _gram_keys(self, lines: TokenizedTexts) -> _Ngrams:
        """Encode every n-gram of up to three in-vocabulary words, including those that span line breaks."""
        word_ids = np.append(
            (pc.index_in(lines.vocabulary, self._words).fill_null(-1).to_numpy() + 1)[
                lines.codes
            ],
            0,
        )
        line = parent_indices(lines.counts)
        ends = np.flatnonzero(word_ids)
        ngrams = [(line[ends], line[ends], word_ids[ends])]
        for shift in range(1, _MAX_NGRAM):
            can_extend = word_ids[ends + 1] > 0
            ends = ends[can_extend] + 1
            ngrams.append(
                (
                    line[ends - shift],
                    line[ends],
                    ngrams[-1][2][can_extend] * (len(self._words) + 1) + word_ids[ends],
                )
            )
        return _Ngrams(*map(np.concatenate, zip(*ngrams)))


def train_license_classifier(
    docs: DataFrame, max_background: int = 2_000
) -> LicenseClassifier:
    """Train a classifier with up to ``max_background`` hash-sampled paragraphs of ``docs`` as background text."""
    text = col("text").cast("string")
    paragraphs = F.split(text, "\n")
    sampled_paragraph = get(paragraphs, pmod(F.hash(text), F.size(paragraphs)))
    candidates = docs.filter(text != "").select(
        xxhash64(text).alias("draw"), sampled_paragraph
    )
    sample = sample_by_hash(
        candidates, col("draw"), max_background, docs.count()
    ).collect()
    return LicenseClassifier(sorted({paragraph for _, paragraph in sample}))


def scan_licenses(docs: DataFrame, classifier: LicenseClassifier) -> DataFrame:
    """Add a ``findings`` column, and a ``licenses`` column with the sorted distinct families found.

    The full text is scanned both line by line and with lines joined up to a blank line, so a notice may be wrapped
    at any width. Each finding has its zero-based first line as ``paragraph``, the ``predicted`` class with its
    ``probability``, and the ``similarity`` to that family's closest template. Its ``family`` is the predicted one
    if both scores meet their thresholds, and ``unknown`` otherwise. A null or empty text has no findings.
    """
    broadcast_classifier = broadcast_with_code(docs.sparkSession, classifier)
    findings_udf = make_text_udf(
        lambda texts: broadcast_classifier.value.findings(texts),
        _FINDINGS_SCHEMA,
        256 * 1024,
    )
    scanned = spread(docs).withColumn("findings", findings_udf(col("text")))
    return scanned.withColumn(
        "licenses", array_sort(array_distinct(col("findings")["family"]))
    )


def _build_features(ngrams: _Ngrams, paragraph_ids: np.ndarray) -> SparseRows:
    """Build binary n-gram features per paragraph, unnormalised so that a long paragraph does not dilute a notice."""
    rows = paragraph_ids[ngrams.first]
    keys, _ = value_counts(
        (rows << 32 | ngrams.keys)[rows == paragraph_ids[ngrams.last]]
    )
    offsets = np.searchsorted(keys, np.arange(paragraph_ids.max(initial=-1) + 2) << 32)
    return SparseRows(keys & 0xFFFFFFFF, np.ones(len(keys), np.float32), offsets)


def _generate_examples(
    background: list[str], vocabulary: list[str]
) -> Iterator[tuple[str, str]]:
    """Yield synthetic ``(label, paragraph)`` training examples for every class."""
    rng = random.Random(0)

    def augment(text: str) -> str:
        words = text.split()
        if len(words) > 12 and rng.random() < 0.5:
            del words[rng.choice((0, -1))]
        before, after = (
            rng.choice(background) if rng.random() < 0.25 else "" for _ in range(2)
        )
        return " ".join((before, *words, after))

    templates_by_family: dict[str, list[str]] = {}
    for family, template in build_templates():
        templates_by_family.setdefault(family, []).append(template)
    license_names = [name for aliases in LICENSE_NAMES.values() for name in aliases]
    for _ in range(_EXAMPLES_PER_CLASS):
        for family, templates in templates_by_family.items():
            # A grant followed by "All rights reserved." still counts as a grant.
            yield family, augment(rng.choice(templates)) + " All rights reserved." * (
                rng.random() < 0.05
            )
        fake_name = "".join(rng.choices(string.ascii_lowercase, k=7))
        for pattern in rng.sample(
            (
                "{}",
                "the {} License",
                "the {} Public License",
                "the {} License, version 2.0",
            ),
            2,
        ):
            yield UNKNOWN, augment(
                rng.choice(GRANT_TEMPLATES).format(pattern.format(fake_name))
            )
        yield _NO_LICENSE, augment(
            rng.choice(MENTION_TEMPLATES).format(rng.choice(license_names))
        )
        yield _NO_LICENSE, augment(rng.choice(NEGATIVE_EXAMPLES))
        # Use randomly ordered licence words as negatives so that the model learns phrases rather than single words.
        for size in (0, 1, 2, 5, 20):
            yield _NO_LICENSE, augment(" ".join(rng.choices(vocabulary, k=size)))
        for _ in range(4):
            yield _NO_LICENSE, rng.choice(background)
