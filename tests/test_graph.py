from __future__ import annotations

import random
from collections import defaultdict
from itertools import combinations, pairwise
from statistics import fmean

import numpy as np
import pytest

from tests.support import assert_same_rows, create_df, read_rows, collect_rows, run_sql
from tickertide.operators import co_mentions, graph
from tickertide.plans import forum
from tickertide.plans.sql import build_statement

GROUPS_SCHEMA = "nodes array<string>, weight long"


def create_groups_df(spark, edges):
    return create_df(spark, GROUPS_SCHEMA, [([a, b], weight) for a, b, weight in edges])


def build_adjacency_matrix(edges):
    nodes = sorted({node for edge in edges for node in edge[:2]})
    weights = np.zeros((len(nodes), len(nodes)), dtype=int)
    for a, b, weight in edges:
        weights[nodes.index(a), nodes.index(b)] = weight
    return nodes, weights + weights.T


def solve_pagerank(edges):
    nodes, weights = build_adjacency_matrix(edges)
    strength, n = weights.sum(axis=0), len(nodes)
    ranks = np.linalg.solve(np.eye(n) - 0.85 * weights / strength, np.full(n, 0.15 / n))
    columns = ((weights > 0).sum(axis=0), strength, ranks)
    return zip(nodes, *(column.tolist() for column in columns), strict=True)


@pytest.fixture(scope="module")
def sample_links(tables):
    return [
        row[:3]
        for row in collect_rows(run_sql(tables, build_statement("symbol_co_mentions")))
    ]


def test_connected_components_of_long_chain_star_and_cycle(spark):
    chain = [f"c{n:03d}" for n in range(200)]
    random.Random(2).shuffle(chain)
    spokes = [f"h{n:02d}" for n in range(50)]
    edges = [
        *pairwise(chain),
        *(("hub", spoke) for spoke in spokes),
        *pairwise("xyzxx"),
    ]
    roots = graph.connected_components(
        create_df(spark, "source string, target string", edges)
    )
    components = (chain, [*spokes, "hub"], list("xyz"))
    assert_same_rows(
        roots, [(node, min(c)) for c in components for node in c if node != min(c)]
    )


def test_page_rank_converges_on_bipartite_graph(spark):
    edges = [("hub", f"s{n}", n + 1) for n in range(9)] + [
        ("a", "b", 100),
        ("b", "c", 1),
    ]
    expected = [
        (node, strength, rank) for node, _, strength, rank in solve_pagerank(edges)
    ]
    assert_same_rows(graph.page_rank(create_groups_df(spark, edges)), expected, 1e-9)


def test_symbol_centrality_matches_exact_solution_on_sample_data(
    spark, tables, sample_links
):
    assert_same_rows(
        forum.symbol_centrality(spark, tables), solve_pagerank(sample_links), 1e-9
    )


def test_labels_propagate_one_hop_per_iteration(spark, no_broadcasts):
    edges = create_groups_df(
        spark, [("a", "b", 3), ("b", "c", 1), ("c", "d", 1), ("x", "y", 1)]
    )
    seed_labels = create_df(
        spark, "node string, value double", [("a", 0.8), ("unlinked", 1.0)]
    )
    estimates = {"b": 0.6, "c": 0.3, "d": 0.0, "x": 0.0, "y": 0.0}
    assert_same_rows(
        graph.propagate_labels(edges, seed_labels, steps=2),
        [
            ("a", True, 0.8),
            *((node, False, value) for node, value in estimates.items()),
        ],
    )


def test_sentiment_propagation_matches_numpy_on_sample_data(
    spark, tables, sample_links
):
    daily_scores = defaultdict(list)
    for ticker, _, compound in read_rows(tables, "sentiment_history"):
        daily_scores[ticker].append(compound)
    nodes, weights = build_adjacency_matrix(sample_links)
    has_news = [node in daily_scores for node in nodes]
    scores = np.array([fmean(daily_scores.get(node, [0.0])) for node in nodes])
    for _ in range(10):
        scores = np.where(has_news, scores, weights @ scores / weights.sum(axis=1))
    expected = zip(nodes, has_news, scores.tolist(), strict=True)
    assert_same_rows(forum.sentiment_propagation(spark, tables), expected)


def test_large_symbol_set_yields_each_pair_once(spark):
    symbols = [f"S{n:03d}" for n in range(130)]
    sets = create_df(
        spark, "symbols array<string>, posts long", [(symbols, 2), (["S000"], 5)]
    )
    assert_same_rows(
        co_mentions.count_shared_posts(sets),
        [(*p, 2) for p in combinations(symbols, 2)],
    )


def test_incidence_rows_grow_linearly_with_group_size(spark):
    symbols = [f"S{n}" for n in range(1_000)]
    groups = create_df(spark, GROUPS_SCHEMA, [(symbols, 2), (["ALONE"], 9)])
    with graph.build_incidence(groups) as incidence_df:
        assert incidence_df.count() == 1_000
    assert_same_rows(
        graph.page_rank(groups), [(symbol, 1_998, 0.001) for symbol in symbols], 1e-9
    )


def test_themes_link_symbols_with_frequency_ratio_up_to_twenty(spark):
    symbol_sets = [
        (["A", "B"], 2),
        (["B"], 38),
        (["C", "D"], 2),
        (["D"], 39),
        (["E", "F"], 1),
    ]
    rows = [(*symbol_set, set_id) for set_id, symbol_set in enumerate(symbol_sets)]
    schema = "symbols array<string>, posts long, set_id long"
    themes = co_mentions.cluster_themes(create_df(spark, schema, rows))
    assert_same_rows(
        themes, [("A", "A", 2), ("B", "A", 2), *((s, s, 1) for s in "CDEF")]
    )
