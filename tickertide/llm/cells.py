"""Inverted file (IVF) cells that partition vectors by cosine similarity and route search queries."""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col, get, lit, posexplode

from tickertide.llm.batches import limit_arrow_batch_size
from tickertide.operators.ranking import bounded_sample

# Limits on the data collected and broadcast. Larger inputs just get more partitions per cell.
MAX_CELLS = 2_048
MAX_SAMPLE_ROWS = 65_536

_SAMPLE_ROWS_PER_CELL = 256
_KMEANS_ITERATIONS = 10
_BATCH_ROWS = 1_024


def to_padded_matrix(
    list_array: pa.Array | pa.ChunkedArray, width: int = 0
) -> np.ndarray:
    """Convert lists to the rows of a zero-padded matrix, truncated to ``width`` if given."""
    if isinstance(list_array, pa.ChunkedArray):
        list_array = list_array.combine_chunks()
    lengths = list_array.value_lengths().to_numpy()
    values = list_array.flatten().to_numpy()
    matrix = np.zeros((len(list_array), lengths.max(initial=width)), values.dtype)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = values
    return matrix[:, : width or None]


def l2_normalize(vectors: np.ndarray) -> np.ndarray:
    """Scale each row to unit length as float32. All-zero rows are left unchanged."""
    max_abs = np.abs(vectors).max(axis=1, keepdims=True)
    scaled = (vectors / np.where(max_abs > 0, max_abs, 1)).astype(np.float32)
    return scaled / np.maximum(np.linalg.norm(scaled, axis=1, keepdims=True), 1)


def _find_nearest_centroids(
    centroids: np.ndarray, points: np.ndarray, k: int
) -> np.ndarray:
    top_k = []
    for batch in np.array_split(points, len(points) // _BATCH_ROWS + 1):
        distances = -batch @ centroids.T
        order = (
            distances.argmin(axis=1)[:, None]
            if k == 1
            else distances.argsort(kind="stable")
        )
        top_k.append(order[:, :k].astype(np.int32))
    return np.concatenate(top_k)


@dataclass(frozen=True)
class Cells:
    """A coarse quantizer. ``centres`` holds the cell centroids, one unit vector per row."""

    centres: np.ndarray

    def __len__(self) -> int:
        return len(self.centres)

    @classmethod
    def fit(cls, df: DataFrame, num_cells: int) -> Cells:
        """Fit about ``num_cells`` centroids by spherical k-means on a bounded sample of ``vector``."""
        num_cells = min(num_cells, MAX_CELLS)
        sample_size = min(num_cells * _SAMPLE_ROWS_PER_CELL, MAX_SAMPLE_ROWS)
        sample = bounded_sample(df.select("vector"), "vector", sample_size).toArrow()
        if not len(sample):
            return cls(np.ones((1, 1), np.float32))
        points = np.unique(l2_normalize(to_padded_matrix(sample["vector"])), axis=0)
        centroids = np.random.default_rng(0).permutation(points)[:num_cells]
        for _ in range(_KMEANS_ITERATIONS):
            sums = centroids.copy()
            np.add.at(sums, _find_nearest_centroids(centroids, points, 1)[:, 0], points)
            centroids = l2_normalize(sums)
        return cls(centroids)

    def route(self, df: DataFrame, num_probes: int) -> DataFrame:
        """Emit each row once per ``cell`` nearest its ``vector``, with the cell's rank in ``probe``."""
        centroids_bc = df.sparkSession.sparkContext.broadcast(self.centres)

        @arrow_udf("array<int>")
        def find_nearest_cells(vectors: pa.Array) -> pa.Array:
            points = l2_normalize(
                to_padded_matrix(vectors, centroids_bc.value.shape[1])
            )
            return pa.array(
                list(_find_nearest_centroids(centroids_bc.value, points, num_probes)),
                pa.list_(pa.int32()),
            )

        limit_arrow_batch_size(df.sparkSession)
        return df.select(
            "*", posexplode(find_nearest_cells("vector")).alias("probe", "cell")
        )

    def parts(self, routed_df: DataFrame, rows_per_partition: int) -> Column:
        """Return the number of partitions needed for the routed rows in each row's ``cell``."""
        cell_sizes = dict(routed_df.groupBy("cell").count().collect())
        counts = [
            math.ceil(cell_sizes.get(cell, 1) / rows_per_partition)
            for cell in range(len(self))
        ]
        return get(lit(counts), col("cell"))
