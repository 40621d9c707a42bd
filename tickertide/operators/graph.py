"""Iterative algorithms on undirected graphs.

Connected components takes one ``source``, ``target`` row per edge. The weighted algorithms take
groups: an array of distinct ``nodes`` forming a clique, and the ``weight`` of its edges. A node's
message from a group is the group total minus its own contribution, so each iteration scales with
the number of group members rather than pairs. Memberships are packed once and never reshuffled.

The edges of a high-degree node are never collected into a single task. Lineage is truncated using
the shared checkpoint directory.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from contextlib import AbstractContextManager

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_set,
    count,
    explode,
    greatest,
    inline,
    least,
    lit,
    pmod,
    posexplode,
    size,
    struct,
)

from tickertide.operators.incidence import Incidence, Vectors, packed
from tickertide.operators.lookup import Lookup
from tickertide.workspace import materialize, materialize_as_table

DAMPING = 0.85
RANK_TOLERANCE = 1e-9
PROPAGATION_STEPS = 10

_STEPS_PER_CHECK = 5
_MAX_STEPS = 1_000
_HUB_SALTS = 256


def symmetrise_edges(edges: DataFrame) -> DataFrame:
    """Emit each edge in both directions, in a single pass over the input."""
    other_cols = [name for name in edges.columns if name not in ("source", "target")]
    reversed_edge = struct(col("target").alias("source"), col("source").alias("target"))
    return edges.select(
        inline(array(struct("source", "target"), reversed_edge)), *other_cols
    )


def _with_min_neighbour(edges: DataFrame, nodes: Lookup) -> DataFrame:
    """Add ``least``, the minimum of each source node and its neighbours.

    If the nodes are too large to broadcast, edges are salted to spread out high-degree nodes, and
    each node is replicated only to the salts that its edges use.
    """
    min_neighbour = F.min(least("source", "target")).alias("least")
    if nodes.is_small:
        return nodes.with_rows(edges.groupBy("source").agg(min_neighbour)).join_to(
            edges, "source"
        )
    salted = edges.withColumn("salt", pmod(F.hash("target"), lit(_HUB_SALTS)))
    per_node = salted.groupBy("source").agg(
        min_neighbour, collect_set("salt").alias("salts")
    )
    replicated = per_node.select("source", "least", explode("salts").alias("salt"))
    return salted.join(replicated.hint("merge"), ["source", "salt"]).drop("salt")


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every source node has exactly one incident edge."""
    endpoints = edges.select(
        posexplode(array("target", "source")).alias("is_source", "node")
    )
    is_inner = (F.max("is_source") == 1) & (count("*") > 1)
    return (
        endpoints.groupBy("node")
        .agg(is_inner.alias("is_inner"))
        .filter("is_inner")
        .isEmpty()
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each non-root ``node`` to its ``root``, the minimum node in its component.

    Alternates the large-star and small-star steps of Kiveris et al., "Connected Components in
    MapReduce and Beyond", SoCC 2014, which halve long paths instead of traversing them hop by hop.
    """
    source = col("source")
    target = col("target")
    min_neighbour = col("least")
    oriented_edges = materialize_as_table(
        edges.filter(source != target).select(
            greatest(source, target).alias("source"),
            least(source, target).alias("target"),
        )
    )
    nodes = Lookup.measured(
        symmetrise_edges(oriented_edges)
        .groupBy("source")
        .agg(F.max("target").alias("to"))
    )
    while not _is_star_forest(oriented_edges):
        large_star = (
            _with_min_neighbour(symmetrise_edges(oriented_edges), nodes)
            .filter(target > source)
            .select(target.alias("source"), min_neighbour.alias("target"))
            .distinct()
        )
        oriented_edges = materialize_as_table(
            _with_min_neighbour(materialize(large_star), nodes)
            .select(
                explode(array(source, target)).alias("source"),
                min_neighbour.alias("target"),
            )
            .filter(source != target)
            .distinct()
        )
    return oriented_edges.toDF("node", "root")


def build_incidence(groups: DataFrame) -> AbstractContextManager[Incidence]:
    """Build the packed incidence structure for groups with at least two nodes."""
    return packed(groups.filter(size("nodes") > 1).select("nodes", "weight"))


def _aggregate_messages(
    graph: Incidence, output_name: str, message_fn: Callable[[Vectors], np.ndarray]
) -> None:
    """Store the edge-weighted sum of each node's incoming messages as ``output_name``."""
    graph.exchange(
        output_name,
        message_fn,
        lambda total, own_value, weight: (total - own_value) * weight,
    )


def page_rank(
    groups: DataFrame, damping: float = DAMPING, tolerance: float = RANK_TOLERANCE
) -> DataFrame:
    """Compute ``strength`` and weighted PageRank (``centrality``) for each non-isolated ``node``.

    Stops once the L1 error is guaranteed to be below ``tolerance``. A random walk on an undirected
    graph has real eigenvalues, so second-order Richardson iteration applies (Golub and Varga,
    1961); in the worst case it takes under a third of the steps of power iteration.
    """
    with build_incidence(groups) as graph:
        _aggregate_messages(graph, "strength", lambda v: v["one"])
        node_count, total_strength = graph.totals(
            lambda v: v["one"], lambda v: v["strength"]
        )
        teleport_prob = (1 - damping) / node_count if graph.count() else 0.0
        momentum = 2 / (1 + math.sqrt(1 - damping**2))
        graph.assign(
            rank=lambda v: teleport_prob + damping * v["strength"] / total_strength
        )
        graph.assign(earlier=lambda v: v["rank"])

        for step in range(1, _MAX_STEPS + 1):
            _aggregate_messages(graph, "inflow", lambda v: v["rank"] / v["strength"])
            graph.assign(centrality=lambda v: teleport_prob + damping * v["inflow"])
            graph.assign(
                rank=lambda v: v["earlier"]
                + momentum * (v["centrality"] - v["earlier"]),
                earlier=lambda v: v["rank"],
            )
            if step % _STEPS_PER_CHECK == 0:
                # Power iteration contracts the error by the damping factor, so the residual bounds it.
                (residual,) = graph.totals(
                    lambda v: abs(v["centrality"] - v["earlier"])
                )
                if residual * damping / (1 - damping) < tolerance:
                    ranks = graph.table("node", "strength", "centrality")
                    strength_type = groups.agg(F.sum("weight")).schema[0].dataType
                    return ranks.withColumn(
                        "strength", col("strength").cast(strength_type)
                    )
    raise RuntimeError(
        f"PageRank did not reach a tolerance of {tolerance} in {_MAX_STEPS} steps"
    )


def propagate_labels(
    groups: DataFrame, seeds: DataFrame, steps: int = PROPAGATION_STEPS
) -> DataFrame:
    """Propagate seed values through the graph, returning ``node``, ``is_known`` and ``value``.

    Seed values stay fixed. All other nodes start at 0 and are updated synchronously in each step
    to the edge-weighted mean of their neighbours' values.
    """
    valid_seeds = seeds.filter(col("value").isNotNull()).fillna({"value": 0})
    with build_incidence(groups) as graph:
        graph.load(valid_seeds.select("node", "value", lit(1.0).alias("is_known")))
        _aggregate_messages(graph, "strength", lambda v: v["one"])
        for _ in range(steps):
            _aggregate_messages(graph, "inflow", lambda v: v["value"])
            graph.assign(
                value=lambda v: np.where(
                    v["is_known"], v["value"], v["inflow"] / v["strength"]
                )
            )
        values = graph.table("node", "is_known", "value")
    return values.withColumn("is_known", col("is_known") > 0)
