"""Weighted graph algorithms shuffle the groups once, regardless of the number of iterations."""

from __future__ import annotations

import numpy as np

from tests.metrics import task_totals
from tests.support import assert_same_rows, create_df, collect_rows
from tickertide.operators import graph


def test_multi_block_iterations_do_not_shuffle_group_members(
    spark, no_broadcasts, tmp_path
):
    rng = np.random.default_rng(0)
    nodes = [f"S{n}" for n in range(60)]
    incidence = (rng.random((8_000, 60)) < np.linspace(0.05, 0.45, 60)).astype(int)
    post_counts = rng.integers(1, 4, len(incidence))
    rows = [
        (list(np.compress(row, nodes)), n)
        for row, n in zip(incidence, post_counts, strict=True)
    ]
    groups = create_df(spark, "nodes array<string>, weight long", rows)
    seed_labels = create_df(spark, "node string, value double", [("S0", 1.0)])
    with task_totals(spark, tmp_path / "events") as metrics:
        ranks = collect_rows(graph.page_rank(groups))
        labels = collect_rows(
            graph.propagate_labels(groups, seed_labels, steps=1).drop("is_known")
        )

    weights = incidence.T * post_counts @ incidence
    np.fill_diagonal(weights, 0)
    strength = weights.sum(axis=0)
    exact_ranks = np.linalg.solve(
        np.eye(60) - 0.85 * weights / strength, np.full(60, 0.15 / 60)
    )
    assert_same_rows(
        ranks, zip(nodes, strength.tolist(), exact_ranks.tolist(), strict=True), 1e-9
    )
    assert_same_rows(
        labels, zip(nodes, [1.0, *(weights[0] / strength).tolist()[1:]], strict=True)
    )
    assert 0 < metrics["shuffled_rows"] < 3 * len(rows)
    assert metrics["shuffled_bytes"] < 40 * incidence.sum()
