"""The holdout split and shared utilities for the boosted models."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import col, crc32


def is_held_out() -> Column:
    """Check whether a document is in the deterministic one-third holdout; false for a null id."""
    return (crc32(col("doc_id").cast("string")) % 3).eqNullSafe(1)


def as_matrix(column: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Convert an Arrow column of equal-length numeric lists to a matrix with one row per list."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    return column.flatten().to_numpy().reshape(-1, width)


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Convert log-odds to probabilities."""
    return 0.5 + 0.5 * np.tanh(logits / 2)


def log_odds(labels: np.ndarray) -> float:
    """Return the smoothed log-odds of label 1, or 0 if ``labels`` is empty."""
    return float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))


def quantile_edges(features: np.ndarray, max_bins: int) -> list[np.ndarray]:
    """Compute the edges of up to ``max_bins`` quantile bins per feature, midway between values."""
    edges, num_rows = [], len(features)
    indices = np.arange(1, max_bins if num_rows else 0) * num_rows // max_bins
    for column in np.sort(features, axis=0).T:
        quantiles = np.unique(column[indices])
        next_indices = np.searchsorted(column, quantiles, "right")
        has_next = next_indices < len(column)
        edges.append(
            (quantiles[has_next].astype(float) + column[next_indices[has_next]]) / 2
        )
    return edges


def to_bins(features: np.ndarray, edges: list[np.ndarray]) -> np.ndarray:
    """Discretise a feature matrix into bin indices, returning one row per feature."""
    return np.array(list(map(np.searchsorted, edges, features.T)), np.uint8)
