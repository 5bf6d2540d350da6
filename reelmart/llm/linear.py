"""Sparse multinomial logistic regression, fitted by follow-the-regularised-leader (McMahan et al., 2013)."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from reelmart.llm.arrays import (
    from_list_array,
    list_sums,
    lengths_to_offsets,
    concat_ranges,
    to_list_array,
)

SPARSE_ROW_SCHEMA = "features array<int>, values array<float>"


class SparseRows(NamedTuple):
    """CSR matrix: row ``i`` has distinct ``features`` and their ``values`` at ``offsets[i]:offsets[i + 1]``."""

    features: np.ndarray
    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def from_arrow(cls, column: pa.ChunkedArray) -> SparseRows:
        """Build sparse rows from an Arrow column matching :data:`SPARSE_ROW_SCHEMA`."""
        features, values = column.combine_chunks().flatten()
        return cls(from_list_array(features)[0], *from_list_array(values))

    def to_arrow(self) -> pa.StructArray:
        """Convert to an Arrow column matching :data:`SPARSE_ROW_SCHEMA`."""
        features = to_list_array(self.features.astype(np.int32), self.offsets)
        values = to_list_array(self.values.astype(np.float32), self.offsets)
        return pa.StructArray.from_arrays([features, values], ["features", "values"])

    def take(self, indices: np.ndarray) -> SparseRows:
        """Return the rows at the given indices."""
        lengths = np.diff(self.offsets)[indices]
        entries = concat_ranges(self.offsets[indices], lengths)
        return SparseRows(
            self.features[entries], self.values[entries], lengths_to_offsets(lengths)
        )


class LinearModel(NamedTuple):
    """Linear classifier with a row of ``weights`` and a ``bias`` per class. Logits are divided by ``temperature``."""

    weights: np.ndarray
    bias: np.ndarray
    temperature: float = 1.0

    def logits(self, rows: SparseRows) -> np.ndarray:
        """Return the uncalibrated class scores for each row."""
        scores = [
            list_sums(weights[rows.features] * rows.values, rows.offsets, np.float64)
            for weights in self.weights
        ]
        return np.stack(scores, axis=1) + self.bias

    def probabilities(self, rows: SparseRows) -> np.ndarray:
        """Return the class probabilities for each row."""
        return _softmax(self.logits(rows) / self.temperature)

    def calibrated(self, rows: SparseRows, labels: np.ndarray) -> LinearModel:
        """Return this model with the temperature that minimises log loss on the given holdout rows.

        As in Platt scaling, the labels are smoothed by about one error over the whole set. Otherwise a perfectly
        classified holdout set would drive the temperature to zero.
        """
        if not len(labels):
            return self
        logits = self.logits(rows)
        n_classes = len(self.bias)
        smoothing = 1 / (len(labels) + 2)
        targets = np.eye(n_classes)[labels] * (1 - smoothing) + smoothing / n_classes
        # The loss is convex in the inverse temperature, so bisect on the sign of its gradient.
        low, high = 0.05, 20.0
        for _ in range(40):
            mid = (low * high) ** 0.5
            is_overconfident = ((_softmax(logits / mid) - targets) * logits).sum() > 0
            low, high = (mid, high) if is_overconfident else (low, mid)
        return self._replace(temperature=low)


def fit_ftrl(
    rows: SparseRows,
    targets: np.ndarray,
    n_features: int,
    rate: float,
    l1: float,
    l2: float,
    epochs: int,
) -> LinearModel:
    """Fit a model by FTRL-Proximal with an elastic-net penalty. ``targets`` holds each row's class probabilities.

    Each weight has its own decaying learning rate, and stays exactly 0 until its accumulated gradient exceeds ``l1``.
    """
    # The z and n accumulators from the paper. The last feature is the bias term, which is present in every row.
    z, n = np.zeros((2, n_features + 1, targets.shape[1]), np.float32)

    def compute_weights(z_values: np.ndarray, sqrt_n: np.ndarray) -> np.ndarray:
        return (z_values.clip(-l1, l1) - z_values) / ((0.1 + sqrt_n) / rate + l2)

    rng = np.random.default_rng(0)
    for _ in range(epochs):
        for row in rng.permutation(len(targets)):
            span = slice(rows.offsets[row], rows.offsets[row + 1])
            features = np.append(rows.features[span], n_features)
            values = np.append(rows.values[span], np.float32(1))
            row_z = z.take(features, axis=0)
            row_n = n.take(features, axis=0)
            sqrt_n = np.sqrt(row_n)
            weights = compute_weights(row_z, sqrt_n)
            gradient = np.outer(
                values, (_softmax(values @ weights) - targets[row]).astype(np.float32)
            )
            n[features] = row_n = row_n + gradient**2
            z[features] = row_z + gradient - (np.sqrt(row_n) - sqrt_n) / rate * weights
    weights = compute_weights(z, np.sqrt(n))
    return LinearModel(np.ascontiguousarray(weights[:-1].T), weights[-1])


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)
