"""Approximate nearest neighbours by inner product, using greedy search on an NN-descent graph.

Distinct vectors are clustered into cells by direction, and each cell is hash-partitioned into
shards that fit in one task. NN-descent (Dong et al., WWW 2011) starts from random links within each
shard. Each iteration self-joins the links to find two-hop neighbours, and each node keeps its
nearest candidates so far. Blocks of queries then search the graphs of their nearest cells, and
Spark merges the results.

The search effort required depends on the data. A sample of calibration queries is therefore scored
against all rows, and the search is widened until it reaches the target recall.
"""

from __future__ import annotations

import logging
import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    concat,
    desc,
    exists,
    explode,
    forall,
    greatest,
    lit,
    pmod,
    posexplode,
    row_number,
    sequence,
    size,
    sort_array,
    when,
)

from tickertide.llm.batches import limit_arrow_batch_size
from tickertide.llm.cells import Cells, to_padded_matrix
from tickertide.operators.lookup import get_shuffle_partitions
from tickertide.operators.ranking import bounded_sample, top_n_per_group
from tickertide.workspace import materialize_as_table

log = logging.getLogger(__name__)

NUM_NEIGHBOURS = 20
SHARD_ROWS = 16_384
GRAPH_DEGREE = 16
MAX_ITERATIONS = 6
CONVERGENCE_THRESHOLD = 0.05
INITIAL_BEAM_WIDTH = 256
CALIBRATION_QUERIES = 200
TARGET_RECALL = 0.95
QUERIES_PER_BLOCK = 1_024

# Wider than any shard, which forces a brute-force search.
EXHAUSTIVE_BEAM_WIDTH = 1 << 31

_NUM_ENTRY_POINTS = 64
_MAX_STEPS_PER_BEAM = 16
# Fraction of the allowed recall loss that may come from unprobed cells.
_CELL_MISS_RATE = 0.2
_ROUNDING_TOLERANCE = 1e-9
_SLOT_LIST_TYPE = pa.list_(pa.int32())
_HIT_TYPE = pa.struct(
    {
        "query_id": pa.int64(),
        "probe": pa.int32(),
        "vec_id": pa.int64(),
        "score": pa.float64(),
    }
)


def get_valid_vectors(df: DataFrame) -> DataFrame:
    """Return finite, non-zero ``embedding`` values as ``vector``, deduplicated on ``vec_id``."""
    vector = col("embedding")
    is_finite = forall(
        vector, lambda value: value.isNotNull() & (F.abs(value) < math.inf)
    )
    is_valid = (
        col("vec_id").isNotNull() & is_finite & exists(vector, lambda value: value != 0)
    )
    valid_df = df.filter(is_valid).select(
        col("vec_id").cast("long"), vector.alias("vector")
    )
    return valid_df.dropDuplicates(["vec_id"])


def _to_scaled_float32(vectors: np.ndarray) -> np.ndarray:
    """Convert vectors to float32 for graph traversal, scaled so that products cannot overflow."""
    return (vectors / (np.abs(vectors).max() or 1)).astype(np.float32)


def _explode_range(count: Column) -> Column:
    return explode(sequence(lit(0), count - 1))


def _shard_id(cells: Cells, shard_index: Column) -> Column:
    return col("cell") + len(cells) * shard_index


def _cogroup(left: DataFrame, right: DataFrame, *keys: str):
    """Cogroup with a fixed partition count so AQE cannot coalesce the small, CPU-heavy groups."""
    limit_arrow_batch_size(left.sparkSession)
    num_partitions = get_shuffle_partitions(left.sparkSession)
    left, right = (
        df.repartition(num_partitions, *keys).groupBy(*keys) for df in (left, right)
    )
    return left.cogroup(right)


def _init_random_links(nodes: DataFrame, degree: int) -> DataFrame:
    shard_size = F.count("*").over(Window.partitionBy("shard"))
    random_slots = [
        pmod(F.hash("slot", lit(n)), col("size")).cast("int") for n in range(degree)
    ]
    return nodes.select("shard", "slot", shard_size.alias("size")).select(
        "shard",
        "slot",
        array(*random_slots).alias("fresh"),
        array().cast("array<int>").alias("tried"),
    )


def _get_two_hop_candidates(links: DataFrame) -> DataFrame:
    """For each link from ``slot`` to ``via``, list the neighbours of ``via`` in ``beyond``.

    Paths in which both links were already tried are skipped.
    """
    first_hops = links.select(
        "shard",
        "slot",
        size("fresh").alias("fresh_count"),
        posexplode(concat("fresh", "tried")).alias("place", "via"),
    )
    is_new = col("place") < col("fresh_count")
    second_hops = when(is_new, concat("fresh", "tried")).otherwise(col("fresh"))
    joined = first_hops.join(links.withColumnRenamed("slot", "via"), ["shard", "via"])
    return joined.select("shard", "slot", "via", second_hops.alias("beyond"))


def _refine_links(nodes: pa.Table, hops: pa.Table, degree: int) -> pa.Table:
    """Link each node in a shard to its nearest candidates and its nearest reverse neighbours."""
    nodes = nodes.sort_by("slot")
    hops = hops.sort_by("slot")
    vectors = _to_scaled_float32(to_padded_matrix(nodes["vector"]))
    split_indices = np.searchsorted(hops["slot"].to_numpy(), np.arange(1, len(nodes)))
    second_hops = hops["beyond"].combine_chunks()
    old_links = np.split(hops["via"].to_numpy(), split_indices)
    two_hop_slots = np.split(
        second_hops.flatten().to_numpy(), second_hops.offsets.to_numpy()[split_indices]
    )

    forward_links, scores = [], []
    for slot, reachable in enumerate(zip(old_links, two_hop_slots, strict=True)):
        candidates = np.sort(np.concatenate(reachable))
        candidates = candidates[
            (np.diff(candidates, prepend=-1) > 0) & (candidates != slot)
        ]
        products = vectors.take(candidates, axis=0) @ vectors[slot]
        top_indices = products.argsort()[-degree:]
        forward_links.append(candidates[top_indices])
        scores.append(products[top_indices])
    targets = np.concatenate(forward_links)
    order = np.lexsort((-np.concatenate(scores), targets))
    sources = np.repeat(np.arange(len(nodes)), list(map(len, forward_links)))[order]
    reverse_links = np.split(
        sources, np.searchsorted(targets[order], np.arange(1, len(nodes)))
    )

    new_links, retained_links = [], []
    for forward, reverse, old in zip(
        forward_links, reverse_links, old_links, strict=True
    ):
        links = {*forward.tolist(), *reverse[:degree].tolist()}
        old = set(old.tolist())
        new_links.append(sorted(links - old))
        retained_links.append(sorted(links & old))
    columns = [
        nodes["shard"],
        nodes["slot"],
        pa.array(new_links, _SLOT_LIST_TYPE),
        pa.array(retained_links, _SLOT_LIST_TYPE),
    ]
    return pa.table(columns, ["shard", "slot", "fresh", "tried"])


def greedy_search(
    vectors: np.ndarray, links: np.ndarray, query: np.ndarray, beam: int
) -> np.ndarray:
    """Run a beam search until the top ``beam`` slots are all expanded; return them best first."""
    is_visited = np.zeros(len(vectors), bool)
    frontier = np.arange(0, len(vectors), max(1, len(vectors) // _NUM_ENTRY_POINTS))
    slots = frontier[:0]
    scores = query[:0]
    is_unexpanded = is_visited[:0]
    while True:
        is_visited[frontier] = True
        scores = np.concatenate([scores, vectors.take(frontier, axis=0) @ query])
        top_indices = (-scores).argsort()[:beam]
        slots = np.concatenate([slots, frontier])[top_indices]
        scores = scores[top_indices]
        is_unexpanded = np.concatenate([is_unexpanded, np.ones(len(frontier), bool)])[
            top_indices
        ]
        to_expand = np.flatnonzero(is_unexpanded)[
            : max(_MAX_STEPS_PER_BEAM, beam // _MAX_STEPS_PER_BEAM)
        ]
        if not len(to_expand):
            return slots
        is_unexpanded[to_expand] = False
        is_neighbour = np.zeros_like(is_visited)
        is_neighbour[links[slots[to_expand]]] = True
        frontier = np.flatnonzero(is_neighbour & ~is_visited)


def _brute_force_search(
    vectors: np.ndarray, max_abs: float, query: np.ndarray, count: int
) -> np.ndarray:
    """Return the top ``count`` slots, plus any within floating-point tolerance of the cutoff."""
    scores = vectors @ query
    cutoff = np.partition(scores, -min(count, len(scores)))[-count:].min()
    return np.flatnonzero(
        ~(scores < cutoff - _ROUNDING_TOLERANCE * max_abs * np.abs(query).sum())
    )


def _search_shard(
    nodes: pa.Table, queries: pa.Table, count: int, beam: int
) -> pa.Table:
    """Search a shard for each query's ``count`` nearest rows, excluding self-matches."""
    results = []
    if len(nodes) and len(queries):
        nodes = nodes.sort_by("slot")
        exact_vectors = to_padded_matrix(nodes["vector"]).astype(float)
        ids = nodes["ids"].to_pylist()
        scaled_vectors = _to_scaled_float32(exact_vectors)
        max_abs = np.abs(exact_vectors).max()
        # Add a ring over all slots so the search can escape clusters with no outgoing links.
        links = np.column_stack(
            [to_padded_matrix(nodes["links"]), np.roll(np.arange(len(nodes)), 1)]
        )
        query_vectors = to_padded_matrix(
            queries["vector"], exact_vectors.shape[1]
        ).astype(float)
        query_keys = queries["vec_id"].to_pylist(), queries["probe"].to_pylist()
        for query_id, probe, query in zip(*query_keys, query_vectors, strict=True):
            if beam < len(nodes):
                slots = greedy_search(
                    scaled_vectors, links, _to_scaled_float32(query), beam
                )
                slots = np.sort(slots[: INITIAL_BEAM_WIDTH + count])
            else:
                slots = _brute_force_search(exact_vectors, max_abs, query, count + 1)
            scores = (exact_vectors[slots] * query).sum(axis=1)
            top_indices = (-scores).argsort(kind="stable")[: count + 1]
            ranked = sorted(
                (-scores[n], vec_id) for n in top_indices for vec_id in ids[slots[n]]
            )
            hits = [
                (query_id, probe, vec_id, -neg_score)
                for neg_score, vec_id in ranked
                if vec_id != query_id
            ]
            results += hits[:count]
    return pa.Table.from_struct_array(pa.array(results, _HIT_TYPE))


@dataclass(frozen=True)
class NeighbourGraph:
    """A graph index that returns the ``count`` nearest neighbours of each query.

    ``nodes`` has one row per distinct ``vector``, with its ``cell``, ``shard``, ``slot``, adjacency
    list (``links``) and ``ids``. Identical vectors have equal scores and ties are broken by the
    smaller id, so each node only needs to store its first ``count + 1`` ids.
    """

    nodes: DataFrame
    cells: Cells
    shards_of_cell: Column
    count: int

    @classmethod
    def build(
        cls,
        df: DataFrame,
        count: int = NUM_NEIGHBOURS,
        degree: int = GRAPH_DEGREE,
        shard_rows: int = SHARD_ROWS,
        max_iterations: int = MAX_ITERATIONS,
    ) -> NeighbourGraph:
        """Build an index over all valid vectors, stopping early once few links change.

        Rows with a null id are excluded, as are vectors that are null, empty, zero or contain a
        null or non-finite value. Duplicate rows count once, and shorter vectors are zero-padded.
        Other columns are ignored, and empty input produces an index that returns no results.
        """
        distinct_vectors = materialize_as_table(
            top_n_per_group(get_valid_vectors(df), "vector", [col("vec_id")], count + 1)
            .groupBy("vector")
            .agg(sort_array(collect_list("vec_id")).alias("ids"))
        )
        cells = Cells.fit(
            distinct_vectors, math.ceil(distinct_vectors.count() / shard_rows)
        )
        assigned = cells.route(distinct_vectors, 1).drop("probe")
        num_shards = cells.parts(assigned, shard_rows)
        first_id = col("ids")[0]
        slot = row_number().over(Window.partitionBy("shard").orderBy(first_id)) - 1
        nodes = assigned.withColumn(
            "shard", _shard_id(cells, pmod(F.hash(first_id), num_shards))
        )
        nodes = materialize_as_table(nodes.withColumn("slot", slot))

        links = materialize_as_table(_init_random_links(nodes, degree))
        for _ in range(max_iterations):
            links = materialize_as_table(
                _cogroup(
                    nodes.drop("ids", "cell"), _get_two_hop_candidates(links), "shard"
                ).applyInArrow(
                    lambda shard, hops: _refine_links(shard, hops, degree),
                    "shard int, slot int, fresh array<int>, tried array<int>",
                )
            )
            num_new, num_retained = links.agg(
                F.sum(size("fresh")), F.sum(size("tried"))
            ).first()
            if not num_new or num_new < CONVERGENCE_THRESHOLD * (
                num_new + num_retained
            ):
                break
        links = links.select("shard", "slot", concat("fresh", "tried").alias("links"))
        graph = materialize_as_table(nodes.join(links, ["shard", "slot"]))
        return cls(graph, cells, num_shards, count)

    def tune(
        self, queries: DataFrame, recall: float = TARGET_RECALL
    ) -> tuple[int, int]:
        """Return the beam width and number of cells to probe to reach the target ``recall``.

        Recall is measured on a sample of ``CALIBRATION_QUERIES`` queries against their exact
        neighbours. Clustered vectors need few cells. Unclustered vectors need nearly all of them,
        and a wider beam as dimensionality grows. The beam width doubles without an upper bound, so
        the target is always reached.
        """
        if recall >= 1:
            return EXHAUSTIVE_BEAM_WIDTH, len(self.cells)
        sample = bounded_sample(
            get_valid_vectors(queries), "vec_id", CALIBRATION_QUERIES
        )
        sample = materialize_as_table(sample)

        def collect_hits(beam: int, probes: int) -> dict[tuple, int]:
            results = self._walk(sample, beam, probes).collect()
            return {(row.query_id, row.vec_id): row.probe for row in results}

        if not (ground_truth := collect_hits(EXHAUSTIVE_BEAM_WIDTH, len(self.cells))):
            return INITIAL_BEAM_WIDTH, len(self.cells)
        coverage = 1 - _CELL_MISS_RATE * (1 - recall)
        beam, probes = (
            INITIAL_BEAM_WIDTH,
            sorted(ground_truth.values())[math.ceil(coverage * len(ground_truth)) - 1]
            + 1,
        )
        while (
            measured_recall := len(
                collect_hits(beam, probes).keys() & ground_truth.keys()
            )
            / len(ground_truth)
        ) < recall:
            beam *= 2
        log.info(
            "a beam of %d in %d cells gives a trial recall of %.3f",
            beam,
            probes,
            measured_recall,
        )
        return beam, probes

    def search(
        self,
        queries: DataFrame,
        recall: float = TARGET_RECALL,
        beam: int | None = None,
        probes: int | None = None,
    ) -> DataFrame:
        """Return ``query_id``, 1-based ``rank``, ``vec_id`` and ``score`` for each neighbour found.

        Queries use the same schema and validation rules as the indexed rows. Self-matches are
        excluded. Scores are exact double-precision inner products, and ties are broken by the
        smaller id. If omitted, ``beam`` and ``probes`` are tuned to the target ``recall``; a recall
        of 1 runs an exact search. Queries with too few results are retried against all cells.
        """
        if not (beam and probes):
            tuned_beam, tuned_probes = self.tune(queries, recall)
            beam = beam or tuned_beam
            probes = probes or tuned_probes
        valid_queries = get_valid_vectors(queries)
        results = self._walk(valid_queries, beam, probes)
        if probes < len(self.cells):
            results = materialize_as_table(results)
            complete_ids = results.filter(col("place") == self.count).select("query_id")
            retry_queries = valid_queries.join(
                complete_ids.toDF("vec_id"), "vec_id", "left_anti"
            )
            results = results.join(complete_ids, "query_id").union(
                self._walk(retry_queries, beam, len(self.cells))
            )
        return results.select("query_id", col("place").alias("rank"), "vec_id", "score")

    def _walk(self, queries: DataFrame, beam: int, probes: int) -> DataFrame:
        count, beam = self.count, max(beam, self.count + 1)
        routed = self.cells.route(queries, probes)
        cores_per_cell = queries.sparkSession.sparkContext.defaultParallelism // len(
            self.cells
        )
        num_blocks = greatest(
            self.cells.parts(routed, QUERIES_PER_BLOCK), lit(cores_per_cell)
        )
        shard_queries = (
            routed.withColumn("block", pmod(F.hash("vec_id"), num_blocks))
            .withColumn("part", _explode_range(self.shards_of_cell))
            .withColumn("shard", _shard_id(self.cells, col("part")))
        )
        nodes = self.nodes.withColumn("block", _explode_range(num_blocks))
        hits = _cogroup(nodes, shard_queries, "shard", "block").applyInArrow(
            lambda shard, block: _search_shard(shard, block, count, beam),
            "query_id long, probe int, vec_id long, score double",
        )
        return top_n_per_group(hits, "query_id", [desc("score"), col("vec_id")], count)
