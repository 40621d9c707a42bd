"""Co-mention analysis for stock symbols that appear in the same post title."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    lit,
    posexplode,
    sequence,
    sort_array,
    struct,
)

from tickertide.operators.graph import connected_components, page_rank
from tickertide.operators.lookup import Lookup, get_shuffle_partitions
from tickertide.operators.mentions import SymbolMatcher
from tickertide.workspace import materialize

# Two symbols belong to the same theme if they share at least 2 posts with Jaccard overlap >= 1/20.
THEME_MIN_SHARED_POSTS = 2
THEME_OVERLAP_DIVISOR = 20

_ANCHORS_PER_ROW = 64


def build_symbol_sets(posts: DataFrame, matcher: SymbolMatcher) -> DataFrame:
    """Group posts by their sorted set of ``symbols``, with a ``posts`` count and a ``set_id``."""
    return materialize(
        matcher.occurrences(posts)
        .groupBy("post_id")
        .agg(sort_array(collect_set("symbol")).alias("symbols"))
        .groupBy("symbols")
        .agg(count("*").alias("posts"), F.min("post_id").alias("set_id"))
    )


def count_posts_per_symbol(symbol_sets: DataFrame) -> DataFrame:
    """Count the ``posts`` that mention each symbol, given the output of ``build_symbol_sets``."""
    members = symbol_sets.select(explode("symbols").alias("symbol"), "posts")
    return members.groupBy("symbol").agg(F.sum("posts").alias("posts"))


def count_shared_posts(
    symbol_sets: DataFrame,
    pair_filter: Callable[[Column, Column], Column] | None = None,
) -> DataFrame:
    """Count the posts shared by each pair of co-mentioned symbols.

    Each set is exploded once, regardless of its post count, and only into the pairs that pass
    ``pair_filter``. Very large sets are split into chunks across tasks, each of which pairs a few
    anchor symbols with the symbols that follow them.
    """
    size, start = F.size("symbols"), col("start")
    chunk_starts = sequence(lit(1), size - 1, lit(_ANCHORS_PER_ROW))
    chunks = (
        symbol_sets.filter(size >= 2)
        .withColumn("start", explode(chunk_starts))
        .select("posts", F.slice("symbols", start, size).alias("symbols"))
        .repartition(get_shuffle_partitions(symbol_sets.sparkSession), "symbols")
    )
    anchors = posexplode(F.slice("symbols", 1, _ANCHORS_PER_ROW)).alias(
        "index", "symbol_a"
    )
    candidates = F.slice("symbols", col("index") + 2, size)
    if pair_filter:
        candidates = F.filter(
            candidates, lambda symbol: pair_filter(col("symbol_a"), symbol)
        )
    return (
        chunks.select("*", anchors)
        .withColumn("symbol_b", explode(candidates))
        .groupBy("symbol_a", "symbol_b")
        .agg(F.sum("posts").alias("shared_posts"))
    )


def compute_co_mentions(symbol_sets: DataFrame) -> DataFrame:
    """Return each pair's ``shared_posts``, per-symbol post counts and Jaccard overlap."""
    post_counts = Lookup.measured(count_posts_per_symbol(symbol_sets))
    pairs = post_counts.renamed("symbol_a", "posts_a").join_to(
        count_shared_posts(symbol_sets), "symbol_a"
    )
    pairs = post_counts.renamed("symbol_b", "posts_b").join_to(pairs, "symbol_b")
    overlap = (col("shared_posts") / _union_post_count()).alias("overlap")
    return pairs.select(
        "symbol_a", "symbol_b", "shared_posts", "posts_a", "posts_b", overlap
    )


def to_weighted_groups(symbol_sets: DataFrame) -> DataFrame:
    """Convert symbol sets to the weighted groups that the graph operators expect."""
    return symbol_sets.select(
        col("symbols").alias("nodes"), col("posts").alias("weight")
    )


def compute_centrality(symbol_sets: DataFrame) -> DataFrame:
    """Compute the degree, strength and PageRank of each co-mentioned symbol.

    Only the degree requires expanding the sets into pairs, which is done once.
    """
    endpoints = count_shared_posts(symbol_sets).select(
        explode(array("symbol_a", "symbol_b")).alias("symbol")
    )
    degrees = endpoints.groupBy("symbol").agg(count("*").alias("neighbour_count"))
    return degrees.join(
        page_rank(to_weighted_groups(symbol_sets)).withColumnRenamed("node", "symbol"),
        "symbol",
    )


def _find_theme_edges(symbol_sets: DataFrame) -> DataFrame:
    """Return the pairs that meet the theme thresholds as ``source``, ``target`` edges.

    A pair's shared post count is bounded by the post count of its less frequent symbol. Symbols
    with too few posts, overall or relative to the other symbol, are therefore pruned before pairing.
    """
    totals = count_posts_per_symbol(symbol_sets).toDF("symbol", "total")
    frequent_symbols = Lookup.measured(
        totals.filter(col("total") >= THEME_MIN_SHARED_POSTS)
    )
    members = symbol_sets.select("set_id", "posts", explode("symbols").alias("symbol"))
    frequency_sorted_sets = (
        frequent_symbols.join_to(members, "symbol")
        .groupBy("set_id", "posts")
        .agg(sort_array(collect_list(struct("total", "symbol"))).alias("symbols"))
    )
    shared_posts = col("shared_posts")
    return (
        count_shared_posts(
            frequency_sorted_sets,
            lambda a, b: a["total"] * THEME_OVERLAP_DIVISOR >= b["total"],
        )
        .withColumns(
            {"posts_a": col("symbol_a.total"), "posts_b": col("symbol_b.total")}
        )
        .filter(shared_posts >= THEME_MIN_SHARED_POSTS)
        .filter(shared_posts * THEME_OVERLAP_DIVISOR >= _union_post_count())
        .select(
            col("symbol_a.symbol").alias("source"),
            col("symbol_b.symbol").alias("target"),
        )
    )


def cluster_themes(symbol_sets: DataFrame) -> DataFrame:
    """Label every mentioned symbol with its theme cluster's minimum symbol and size."""
    roots = connected_components(_find_theme_edges(symbol_sets)).toDF("symbol", "root")
    members = materialize(
        count_posts_per_symbol(symbol_sets)
        .join(roots, "symbol", "left")
        .select("symbol", coalesce("root", "symbol").alias("cluster_symbol"))
    )
    cluster_sizes = members.groupBy("cluster_symbol").agg(
        count("*").alias("cluster_size")
    )
    members_with_size = Lookup.measured(cluster_sizes).join_to(
        members, "cluster_symbol"
    )
    return members_with_size.select(*members.columns, "cluster_size")


def _union_post_count() -> Column:
    return col("posts_a") + col("posts_b") - col("shared_posts")
