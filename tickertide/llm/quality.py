"""Interpretable quality classifier: a generalised additive model with pairwise interactions.

Shallow single-feature trees are trained by cyclic gradient boosting and summed into one lookup
table per feature. The feature pairs that best explain the residuals are then fitted the same way
as two-dimensional tables (Lou et al., "Accurate Intelligible Models with Pairwise Interactions",
KDD 2013). A text's log-odds are the intercept plus the table entries for its feature bins.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col

from tickertide.llm.batches import apply_text_udf
from tickertide.llm.text_features import FEATURES, compute_features
from tickertide.llm.training import (
    as_matrix,
    log_odds,
    quantile_edges,
    sigmoid,
    to_bins,
)
from tickertide.operators.ranking import bounded_sample
from tickertide.workspace import materialize_as_table

MAX_TRAINING_ROWS = 100_000
MAX_BINS = 48
BOOSTING_ROUNDS = 40
MAX_INTERACTIONS = 8
LEARNING_RATE = 0.1
TREE_DEPTH = 2

_L2_PENALTY = 5.0

Term = tuple[int, ...]


def _grow_tree(gradient: np.ndarray, hessian: np.ndarray, depth: int) -> np.ndarray:
    """Fit a greedy, axis-aligned tree to a histogram and return the Newton step for each bin."""
    grad_sum, hess_sum = gradient.sum(), hessian.sum()
    best_gain = grad_sum**2 / (hess_sum + _L2_PENALTY) + 1e-9
    best_split = None
    for axis in range(gradient.ndim if depth else 0):
        other_axes = tuple(dim for dim in range(gradient.ndim) if dim != axis)
        left_grad = gradient.sum(other_axes).cumsum()
        left_hess = hessian.sum(other_axes).cumsum()
        right_grad = grad_sum - left_grad
        right_hess = hess_sum - left_hess
        gains = left_grad**2 / (left_hess + _L2_PENALTY) + right_grad**2 / (
            right_hess + _L2_PENALTY
        )
        if len(gains) > 1 and gains[:-1].max() > best_gain:
            best_gain = gains[:-1].max()
            best_split = ([gains[:-1].argmax() + 1], axis)
    if best_split is None:
        return np.full(gradient.shape, grad_sum / (hess_sum + _L2_PENALTY))
    children = zip(
        np.split(gradient, *best_split), np.split(hessian, *best_split), strict=True
    )
    return np.concatenate(
        [_grow_tree(*child, depth - 1) for child in children], best_split[1]
    )


class _Booster:
    """Training state: the current lookup tables and the logits they predict for each row."""

    def __init__(self, features: np.ndarray, labels: np.ndarray):
        self.edges = quantile_edges(features, MAX_BINS)
        self.bins = to_bins(features, self.edges)
        self.labels = labels
        self.logits = np.full(len(labels), log_odds(labels))
        self.tables: dict[Term, np.ndarray] = {}

    def next_tree(self, term: Term) -> tuple[np.ndarray, float]:
        """Fit a tree to the residuals on a term's features and return its updates and gain."""
        shape = tuple(len(self.edges[feature]) + 1 for feature in term)
        bin_indices = np.ravel_multi_index(self.bins[list(term)], shape)
        probs = sigmoid(self.logits)
        gradient, hessian = (
            np.bincount(bin_indices, weights, np.prod(shape)).reshape(shape)
            for weights in (self.labels - probs, probs * (1 - probs))
        )
        updates = _grow_tree(gradient, hessian, TREE_DEPTH)
        return updates, (updates * gradient).sum()

    def cycle(self, terms: Iterable[Term], n_rounds: int) -> None:
        """Boost the terms round-robin with a small learning rate so no single term dominates."""
        for term in list(terms) * n_rounds:
            updates = LEARNING_RATE * self.next_tree(term)[0]
            self.tables[term] = self.tables.get(term, 0) + updates
            self.logits += updates[tuple(self.bins[list(term)])]


@dataclass(frozen=True)
class AdditiveModel:
    """A fitted model with bin edges per feature and log-odds tables per feature and interaction."""

    intercept: float
    edges: list[np.ndarray]
    tables: dict[Term, np.ndarray]

    @classmethod
    def fit(
        cls,
        features: np.ndarray,
        labels: np.ndarray,
        n_rounds: int = BOOSTING_ROUNDS,
        interactions: int = MAX_INTERACTIONS,
    ) -> AdditiveModel:
        """Fit on a feature matrix and binary labels. With no training rows, every score is 0.5."""
        booster = _Booster(features, labels)
        feature_indices = range(features.shape[1])
        booster.cycle(combinations(feature_indices, 1), n_rounds)
        ranked_pairs = sorted(
            combinations(feature_indices, 2),
            key=lambda pair: -booster.next_tree(pair)[1],
        )
        booster.cycle(ranked_pairs[:interactions], n_rounds)
        return cls(log_odds(labels), booster.edges, booster.tables)

    def scores(self, features: np.ndarray) -> np.ndarray:
        """Return the positive-class probability for each row of a feature matrix."""
        bins = to_bins(features, self.edges)
        logits = np.full(len(features), self.intercept)
        for term, table in self.tables.items():
            logits += table[tuple(bins[list(term)])]
        return sigmoid(logits)


def extract_text_features(docs_df: DataFrame) -> DataFrame:
    """Return ``doc_id`` and the ``features`` computed from each row's full text."""

    def featurise_batch(texts: pa.Array) -> pa.Array:
        values = pa.array(compute_features(texts.to_pylist()).ravel())
        return pa.FixedSizeListArray.from_arrays(values, len(FEATURES)).cast(
            pa.list_(pa.float32())
        )

    features = apply_text_udf(docs_df.sparkSession, featurise_batch, "array<float>")
    return docs_df.select("doc_id", features.alias("features"))


def fit_quality_model(
    features_df: DataFrame,
    labels: DataFrame,
    max_training_rows: int = MAX_TRAINING_ROWS,
) -> AdditiveModel:
    """Train a model to predict ``quality`` on at most ``max_training_rows`` labelled documents.

    Labels other than 0 and 1 are ignored. If a document has several labels, the minimum is used.
    """
    valid_labels_df = labels.filter(col("quality").isin(0, 1))
    doc_labels_df = valid_labels_df.groupBy("doc_id").agg(
        F.min("quality").alias("quality")
    )
    sample_df = bounded_sample(doc_labels_df, "doc_id", max_training_rows)
    train_table = (
        features_df.join(sample_df, "doc_id")
        .dropDuplicates(["doc_id"])
        .toArrow()
        .sort_by("doc_id")
    )
    return AdditiveModel.fit(
        as_matrix(train_table["features"], len(FEATURES)),
        train_table["quality"].to_numpy(),
    )


def apply_quality_model(features_df: DataFrame, model: AdditiveModel) -> DataFrame:
    """Return ``doc_id`` and ``score`` for each row of ``extract_text_features`` output."""

    @arrow_udf("double")
    def score_udf(features: pa.Array) -> pa.Array:
        return pa.array(model.scores(as_matrix(features, len(FEATURES))))

    return features_df.select("doc_id", score_udf("features").alias("score"))


def score_quality(
    docs_df: DataFrame, labels: DataFrame, max_training_rows: int = MAX_TRAINING_ROWS
) -> DataFrame:
    """Train on ``labels`` and return each row's ``doc_id`` with a ``score`` between 0 and 1.

    Scores depend only on the full text; other columns are ignored and null is treated as empty.
    Duplicate rows and rows with a null id are scored normally, so identical texts get equal scores.
    With no valid labels every score is 0.5, and empty input produces empty output.
    """
    features_df = materialize_as_table(extract_text_features(docs_df))
    return apply_quality_model(
        features_df, fit_quality_model(features_df, labels, max_training_rows)
    )
