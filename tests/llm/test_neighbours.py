from __future__ import annotations

import math
from itertools import groupby
from operator import itemgetter

import numpy as np
import pytest

from tests.llm.corpora import with_conflicting_columns
from tests.support import assert_same_rows, create_df, read_rows, collect_rows
from tickertide.llm.neighbours import NeighbourGraph
from tickertide.llm.queries import nearest_neighbours


def create_embeddings_df(spark, rows):
    return with_conflicting_columns(
        create_df(spark, "vec_id long, embedding array<float>", rows)
    )


def compute_recall(results, vectors: np.ndarray) -> float:
    """Return recall@20 with every 20th vector as a query. Vector ids must equal row indices."""
    results, vectors, hits = sorted(collect_rows(results)), vectors.astype(float), 0
    by_query = {
        query_id: list(rows) for query_id, rows in groupby(results, itemgetter(0))
    }
    for query_id in range(0, len(vectors), 20):
        scores = np.einsum("ij,j->i", vectors, vectors[query_id])
        true_neighbours = [
            n for n in np.argsort(-scores, kind="stable")[:21] if n != query_id
        ][:20]
        _, ranks, ids, actual_scores = zip(*by_query[query_id], strict=True)
        assert ranks == tuple(range(1, 21))
        assert actual_scores == pytest.approx(scores[list(ids)], abs=1e-12)
        assert list(ids) == sorted(set(ids) - {query_id}, key=lambda n: (-scores[n], n))
        hits += len(set(ids) & set(true_neighbours))
    return hits / len(results)


def test_recall_on_sample_data(spark, tables):
    vectors = np.array([row[1] for row in sorted(read_rows(tables, "embeddings"))])
    assert compute_recall(nearest_neighbours(spark, tables), vectors) >= 0.95


def random_unit_vectors(count: int, dimensions: int) -> np.ndarray:
    vectors = np.random.default_rng(dimensions).normal(size=(count, dimensions))
    return np.float32(vectors / np.linalg.norm(vectors, axis=1, keepdims=True))


@pytest.mark.parametrize("dimensions", [64, 128, 384])
def test_search_widens_to_maintain_recall_on_random_vectors(
    spark, dimensions, record_property
):
    vectors = random_unit_vectors(16_000, dimensions)
    embeddings_df = create_embeddings_df(spark, enumerate(vectors))
    recall = compute_recall(
        NeighbourGraph.build(embeddings_df).search(
            embeddings_df.filter("vec_id % 20 = 0")
        ),
        vectors,
    )
    record_property("recall", recall)
    assert recall >= 0.93


def test_target_recall_of_one_is_exact_regardless_of_graph_quality(spark):
    vectors = random_unit_vectors(3_000, 96)
    vectors[::7] = vectors[1]
    embeddings_df = create_embeddings_df(spark, enumerate(vectors))
    graph = NeighbourGraph.build(
        embeddings_df, degree=1, shard_rows=1_000, max_iterations=0
    )
    assert (
        compute_recall(
            graph.search(embeddings_df.filter("vec_id % 20 = 0"), recall=1), vectors
        )
        == 1
    )


def test_recall_across_shards_with_varying_norms_and_heavily_duplicated_vector(spark):
    rng = np.random.default_rng(0)
    vectors = np.float32(rng.normal(size=(6000, 24)) * rng.uniform(0.5, 2, (6000, 1)))
    vectors[::3] = vectors[0]
    embeddings_df = create_embeddings_df(spark, enumerate(vectors))
    graph = NeighbourGraph.build(embeddings_df, shard_rows=2500)
    assert len(graph.cells) == 2
    assert (
        compute_recall(
            graph.search(embeddings_df.filter("vec_id % 20 = 0"), beam=48), vectors
        )
        >= 0.95
    )


def test_clustered_vectors_need_few_probes(spark):
    rng = np.random.default_rng(2)
    centroids = rng.normal(size=(30, 32))[np.maximum(rng.integers(-15, 30, 3000), 0)]
    vectors = np.float32(centroids + rng.normal(0, 0.2, centroids.shape))
    embeddings_df = create_embeddings_df(spark, enumerate(vectors))
    graph = NeighbourGraph.build(embeddings_df, shard_rows=200, max_iterations=2)
    assert (
        max(size for _, size in collect_rows(graph.nodes.groupBy("shard").count()))
        < 240
    )
    queries_df = embeddings_df.filter("vec_id % 20 = 0")
    assert graph.tune(queries_df)[1] <= len(graph.cells) / 2
    assert compute_recall(graph.search(queries_df), vectors) >= 0.95


def test_query_in_small_cell_returns_all_neighbours(spark):
    vectors = np.float32(np.random.default_rng(3).normal(size=(41, 4)))
    embeddings_df = create_embeddings_df(spark, enumerate(vectors))
    graph = NeighbourGraph.build(embeddings_df, shard_rows=5, max_iterations=1)
    assert (
        compute_recall(
            graph.search(embeddings_df.filter("vec_id % 20 = 0"), probes=1), vectors
        )
        == 1
    )


def test_nn_descent_finds_most_true_neighbours(spark):
    vectors = np.random.default_rng(1).normal(size=(2000, 12)).astype(np.float32)
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    nodes = NeighbourGraph.build(
        create_embeddings_df(spark, enumerate(vectors))
    ).nodes.collect()
    true_neighbours = np.argsort(-vectors @ vectors.T)[:, 1:11]
    assert (
        np.mean([np.isin(true_neighbours[node.slot], node.links) for node in nodes])
        > 0.95
    )


def test_edge_case_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [-math.inf, 1.0],
    ]
    valid_rows = [
        (1, [1.0, 0.0]),
        (2, [1.0, 0.0]),
        (2, [1.0, 0.0]),
        (3, [1.0]),
        (4, [-2.0, 1.0, 5.0]),
    ]
    embeddings_df = create_embeddings_df(
        spark, [*valid_rows, *enumerate(invalid_vectors, 10), (None, [1.0, 1.0])]
    )
    result_df = NeighbourGraph.build(embeddings_df).search(
        embeddings_df.filter("vec_id is null or vec_id not in (1, 3)")
    )
    assert_same_rows(
        result_df,
        [(2, 1, 1, 1.0), (2, 2, 3, 1.0), (2, 3, 4, -2.0)]
        + [(4, n, n, -2.0) for n in (1, 2, 3)],
    )


@pytest.mark.parametrize("rows", [[], [(0, [1.0])]])
def test_empty_or_single_row_table_has_no_neighbours(spark, rows):
    assert (
        NeighbourGraph.build(create_embeddings_df(spark, rows))
        .search(create_embeddings_df(spark, rows))
        .isEmpty()
    )
