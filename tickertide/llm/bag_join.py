"""Exact Jaccard similarity join between the clusters in each candidate group, robust to skew.

Items that occur in exactly the same bags are collapsed into one weighted token. Items that occur in
only one cluster cannot link clusters and are dropped. The compressed bag is called its profile: a
templated page has one token for the template and one per slot. Only profiles are replicated to the
partitions where they are compared.

An oversized group is split by the rarest token that a pair shares, which for similar bags must
occur early in their profiles (the prefix filter of Chaudhuri, Ganti and Kaushik, 2006). A subgroup
that is still oversized is split by the next shared token. When splitting does not reduce the cost,
the group is partitioned into tiles of bounded size. Neither step loses a link.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import groupby
from operator import itemgetter
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_union,
    bit_or,
    bit_xor,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    greatest,
    least,
    lit,
    pmod,
    row_number,
    sequence,
    sort_array,
    struct,
    when,
    xxhash64,
)

from tickertide.llm.batches import map_rows
from tickertide.llm.salting import salted_join, salt_bitmask_agg, with_salt
from tickertide.llm.words import concat_ranges
from tickertide.workspace import materialize_as_table

# Cost of replicating a profile to a group, measured in comparisons.
_REPLICATION_COST = 10
# Split a group only if the total cost of its subgroups is below this fraction of its own cost.
_MAX_COST_RATIO = 0.75
# Tolerance so that rounding errors do not drop pairs exactly at the threshold.
_EPSILON = 1e-6


class BagProfile(NamedTuple):
    """A bag of ``size`` items in cluster ``root``, with the weighted tokens it may share."""

    root: int
    size: int
    tokens: Sequence[int]
    weights: Sequence[int]


class ProbeIndex:
    """An inverted index of the probe profiles that a tile's members are compared against."""

    def __init__(self, profiles: Sequence[BagProfile]):
        roots, sizes, tokens, _ = zip(*profiles, strict=True)
        self.roots = np.array(roots)
        self.sizes = np.array(sizes)
        self.joined_to: dict[int, int] = {}
        flat_tokens = np.concatenate(tokens)
        order = flat_tokens.argsort()
        self.tokens = flat_tokens[order]
        self.owners = np.repeat(np.arange(len(tokens)), list(map(len, tokens)))[order]

    def link(self, member: BagProfile, threshold: float) -> list[tuple[int, int]]:
        """Merge a member's cluster with the clusters of similar probes and return the new edges."""
        root = member.root
        tokens = np.asarray(member.tokens)
        starts = np.searchsorted(self.tokens, tokens, "left")
        counts = np.searchsorted(self.tokens, tokens, "right") - starts
        probe_ids = self.owners[np.repeat(starts, counts) + concat_ranges(counts)]
        overlap = np.bincount(
            probe_ids, np.repeat(member.weights, counts), len(self.sizes)
        )
        matched_roots = np.unique(
            self.roots[overlap / (self.sizes + member.size - overlap) >= threshold]
        )
        while root in self.joined_to:
            root = self.joined_to[root]
        min_root, *other_roots = sorted({root, *matched_roots.tolist()})
        if other_roots:
            self.roots[np.isin(self.roots, other_roots)] = min_root
            self.joined_to.update(dict.fromkeys(other_roots, min_root))
        return [(other_root, min_root) for other_root in other_roots]


def num_splits(total: Column, split_size: int) -> Column:
    """Return the number of splits of ``split_size`` needed to cover ``total``, at least one."""
    return greatest(ceil(total / split_size), lit(1))


def can_reach_threshold(overlap: Column, threshold: float) -> Column:
    """Check whether ``overlap`` items can link a bag of ``size`` to one of at least ``least_size``."""
    min_other_size = greatest("least_size", col("size") * threshold)
    return overlap + _EPSILON >= (col("size") + min_other_size) * (
        threshold / (1 + threshold)
    )


def build_profiles(bags_df: DataFrame) -> DataFrame:
    """Build profiles from rows with a unique ``bag`` hash, a ``root`` and distinct ``items``.

    ``entries`` lists the tokens, rarest first, each with its position (``place``), ``weight`` and
    suffix sum of weights (``rest``); ``shared`` is the total weight. Other columns pass through.
    Bags that share no items with another cluster are dropped.
    """
    keys = [*bags_df.drop("items").columns, "size"]
    items_df = bags_df.withColumn("size", F.size("items")).select(
        *keys, explode("items").alias("item")
    )
    items_df = with_salt(items_df, "bag")
    item_stats_df = items_df.groupBy("item").agg(
        (F.min("root") != F.max("root")).alias("is_shared"),
        count("*").alias("holders"),
        bit_xor("bag").alias("token"),
        salt_bitmask_agg(),
    )
    shared_df = salted_join(items_df, item_stats_df.filter("is_shared"), ["item"])
    tokens_df = shared_df.groupBy(*keys, "holders", "token").agg(
        count("*").alias("weight")
    )
    rarity_window = Window.partitionBy(*keys).orderBy("holders", "token")
    suffix_window = Window.partitionBy(*keys).orderBy(desc("holders"), desc("token"))
    position = row_number().over(rarity_window) - 1
    suffix_weight = F.sum("weight").over(suffix_window)
    entry = struct(
        position.alias("place"), "token", "weight", suffix_weight.alias("rest")
    )
    return (
        tokens_df.withColumn("entry", entry)
        .groupBy(*keys)
        .agg(
            sort_array(collect_list("entry")).alias("entries"),
            count("*").cast("int").alias("length"),
            F.sum("weight").alias("shared"),
        )
    )


def _multi_class_group_stats(members_df: DataFrame, *keys: str) -> DataFrame:
    """Compute statistics for the groups that contain more than one cluster.

    ``main_root`` is the cluster with the most tokens. ``probes`` counts the members of the others.
    """
    cluster_stats_df = members_df.groupBy(*keys, "root").agg(
        count("*").alias("count"),
        F.sum("length").alias("load"),
        F.min("size").alias("least_size"),
        salt_bitmask_agg(),
    )
    main_cluster = F.max(struct("load", "root", "count"))
    group_stats_df = cluster_stats_df.groupBy(*keys).agg(
        main_cluster["root"].alias("main_root"),
        F.sum("count").alias("count"),
        (F.sum("count") - main_cluster["count"]).alias("probes"),
        (F.sum("load") - main_cluster["load"]).alias("probe_tokens"),
        F.min("least_size").alias("least_size"),
        bit_or("salts").alias("salts"),
    )
    return group_stats_df.filter(col("probes") > 0)


def _estimate_join_cost() -> Column:
    return col("count").cast("double") * (col("probes") + _REPLICATION_COST)


@dataclass(frozen=True)
class BagJoin:
    """A similarity self-join of ``profiles`` within each group.

    Each tile indexes about ``tile_tokens`` tokens in memory and streams about ``tile_members``
    members against that index.
    """

    profiles: DataFrame
    threshold: float
    tile_tokens: int
    tile_members: int

    def links(self, members_df: DataFrame) -> DataFrame:
        """Return enough edges between roots to connect all similar members of each ``group``.

        Each member row must have the ``bag``, ``root``, ``size`` and ``length`` of its profile.
        """
        threshold = self.threshold

        def find_edges(rows: Iterator[tuple]) -> Iterator[tuple]:
            for _, tile_rows in groupby(rows, itemgetter(0)):
                index = None
                for is_probe, side in groupby(tile_rows, itemgetter(1)):
                    side = (
                        (is_member, BagProfile(*fields))
                        for _, _, is_member, *fields in side
                    )
                    if is_probe:
                        side = list(side)
                        index = ProbeIndex([profile for _, profile in side])
                    for is_member, profile in side:
                        if index and is_member:
                            yield from index.link(profile, threshold)

        profiles_df = self.profiles.select(
            "bag", "root", "size", "entries.token", "entries.weight"
        )
        tiles_df = self.tiles(members_df).join(profiles_df, "bag").repartition("tile")
        # A tile's edges depend on row order, so the order must be deterministic across task retries.
        sorted_df = tiles_df.sortWithinPartitions(
            "tile", desc("is_probe"), "root", "bag"
        )
        return map_rows(
            sorted_df.drop("bag"), find_edges, "source long, target long"
        ).distinct()

    def tiles(self, members_df: DataFrame) -> DataFrame:
        """Return one row per ``tile`` that a ``bag`` is assigned to, as a probe, a member or both.

        A group's tiles are the cross product of its probe blocks and its member partitions.
        """
        num_blocks = num_splits(col("probe_tokens"), self.tile_tokens)
        num_parts = num_splits(col("count"), self.tile_members)
        block = pmod("bag", num_blocks)
        part = pmod(xxhash64("bag"), num_parts)
        member_tiles = sequence(part, (num_blocks - 1) * num_parts + part, num_parts)
        probe_tiles = sequence(block * num_parts, (block + 1) * num_parts - 1)
        is_probe = col("root") != col("main_root")
        tile_ids = when(is_probe, array_union(member_tiles, probe_tiles)).otherwise(
            member_tiles
        )
        tile_id = col("number")
        return (
            self._without_crowds(members_df)
            .withColumn("number", explode(tile_ids))
            .select(
                "bag",
                struct("group", "number").alias("tile"),
                (is_probe & (tile_id - tile_id % num_parts == block * num_parts)).alias(
                    "is_probe"
                ),
                (tile_id % num_parts == part).alias("is_member"),
            )
        )

    def _without_crowds(self, members_df: DataFrame) -> DataFrame:
        """Split oversized groups while that lowers the cost, and return members with group stats."""
        zero = lit(0).cast("long")
        is_oversized = col("probes") > self.tile_members
        should_split = is_oversized & (
            coalesce("split_cost", zero) < _MAX_COST_RATIO * _estimate_join_cost()
        )
        members_df = members_df.select("group", "bag", "root", "size", "length")
        members_df = members_df.withColumns(
            {"path": zero, "place": lit(0), "held": zero}
        )
        final_dfs = []
        while True:
            members_df = with_salt(materialize_as_table(members_df), "bag")
            groups_df = materialize_as_table(
                _multi_class_group_stats(members_df, "group")
            )
            if groups_df.filter(is_oversized).isEmpty():
                return reduce(
                    DataFrame.union,
                    final_dfs,
                    salted_join(members_df, groups_df, ["group"]),
                )
            trial_df = self._split(
                salted_join(members_df, groups_df.filter(is_oversized), ["group"])
            )
            subgroups_df = _multi_class_group_stats(
                with_salt(trial_df, "bag"), "group", "path"
            )
            costs_df = subgroups_df.groupBy("group").agg(
                F.sum(_estimate_join_cost()).alias("split_cost")
            )
            groups_df = materialize_as_table(groups_df.join(costs_df, "group", "left"))
            unsplit_df, split_df = (
                groups_df.filter(cond).drop("split_cost")
                for cond in (~should_split, should_split)
            )
            final_dfs.append(salted_join(members_df, unsplit_df, ["group"]))
            if split_df.isEmpty():
                return reduce(DataFrame.union, final_dfs)
            # Key subgroups by token path alone, so a pair found in many groups ends up in only a few.
            members_df = self._split(salted_join(members_df, split_df, ["group"]))
            members_df = members_df.withColumn("group", col("path")).distinct()

    def _split(self, members_df: DataFrame) -> DataFrame:
        """Explode each member by the tokens that could be the next one shared with a similar member.

        ``path`` is a hash of the tokens shared so far, ``held`` is their total weight, and ``place``
        is the next position in the profile. A zero-weight sentinel token groups the pairs that
        share no further tokens.
        """
        zero = lit(0).cast("long")
        zero_fields = (zero.alias(name) for name in ("token", "weight", "rest"))
        sentinel = struct(col("length").alias("place"), *zero_fields)

        def is_candidate(entry: Column) -> Column:
            max_overlap = col("held") + entry["rest"]
            return (entry["place"] >= col("place")) & can_reach_threshold(
                max_overlap, self.threshold
            )

        candidates = F.filter(array_append("entries", sentinel), is_candidate)
        joined_df = members_df.join(self.profiles.select("bag", "entries"), "bag")
        return joined_df.withColumn("next", explode(candidates)).select(
            *("group", "bag", "root", "size", "length"),
            xxhash64("path", "next.token").alias("path"),
            least(col("next.place") + 1, "length").alias("place"),
            (col("held") + col("next.weight")).alias("held"),
        )
