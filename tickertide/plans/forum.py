"""Queries over author activity, post timing and stock co-mentions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col

from tickertide.operators import authors, co_mentions, graph, reaction, sketches
from tickertide.sources.tables import InputSource, resolve_input_tables


def author_concentration(spark: SparkSession, folder: InputSource) -> DataFrame:
    """Measure how concentrated each stock's mentions are among authors."""
    inputs = resolve_input_tables(spark, folder)
    return authors.author_concentration(inputs.posts(), inputs.matcher())


def author_activity(spark: SparkSession, folder: InputSource) -> DataFrame:
    """Return each author's posting rate and most mentioned stock, to detect bots and promoters."""
    inputs = resolve_input_tables(spark, folder)
    return authors.author_activity(inputs.posts(), inputs.matcher())


def community_leaderboards(spark: SparkSession, folder: InputSource) -> DataFrame:
    """Return the ten most mentioned stocks for each community in the archive."""
    inputs = resolve_input_tables(spark, folder)
    return authors.community_leaderboards(inputs["submissions"], inputs.matcher())


def coordinated_posting(spark: SparkSession, folder: InputSource) -> DataFrame:
    """Find duplicate titles posted by several accounts on the same day to promote a stock."""
    inputs = resolve_input_tables(spark, folder)
    return authors.coordinated_posting(inputs.posts(), inputs.matcher())


def posts_around_headlines(spark: SparkSession, folder: InputSource) -> DataFrame:
    """Count posts in the hour before and after each headline to measure the forum's reaction."""
    inputs = resolve_input_tables(spark, folder)
    mentions = inputs.matcher().mentions(inputs.posts(), "created_at")
    return reaction.posts_around_headlines(
        reaction.get_timestamped_headlines(inputs["headlines"]), mentions
    )


def approx_rolling_reach(spark: SparkSession, folder: InputSource) -> DataFrame:
    """Estimate the distinct authors mentioning each stock per day and over the trailing week."""
    inputs = resolve_input_tables(spark, folder)
    return sketches.estimate_rolling_reach(inputs.posts(), inputs.matcher())


def approx_heavy_tokens(spark: SparkSession, folder: InputSource) -> DataFrame:
    """Estimate the most frequent uppercase tokens in titles, whether listed symbols or not."""
    inputs = resolve_input_tables(spark, folder)
    return sketches.find_heavy_hitter_tokens(inputs.posts(), inputs.matcher())


def approx_arrival_delay(spark: SparkSession, folder: InputSource) -> DataFrame:
    """Summarize archive arrival delays, which show how long to wait for a day's late data."""
    return sketches.summarize_arrival_delays(
        resolve_input_tables(spark, folder)["submissions"]
    )


def _load_symbol_sets(spark: SparkSession, folder: InputSource) -> DataFrame:
    inputs = resolve_input_tables(spark, folder)
    return co_mentions.build_symbol_sets(inputs.posts(), inputs.matcher())


def symbol_co_mentions(spark: SparkSession, folder: InputSource) -> DataFrame:
    """Compute the title co-mention frequency and association strength of each stock pair."""
    return co_mentions.compute_co_mentions(_load_symbol_sets(spark, folder))


def co_mention_clusters(spark: SparkSession, folder: InputSource) -> DataFrame:
    """Cluster stocks into themes based on their co-mentions."""
    return co_mentions.cluster_themes(_load_symbol_sets(spark, folder))


def symbol_centrality(spark: SparkSession, folder: InputSource) -> DataFrame:
    """Compute each stock's PageRank centrality in the co-mention graph."""
    return co_mentions.compute_centrality(_load_symbol_sets(spark, folder))


def sentiment_propagation(spark: SparkSession, folder: InputSource) -> DataFrame:
    """Infer sentiment for stocks without news by label propagation from co-mentioned stocks."""
    groups = co_mentions.to_weighted_groups(_load_symbol_sets(spark, folder))
    history = resolve_input_tables(spark, folder)["sentiment_history"]
    seeds = history.groupBy(col("ticker").alias("node")).agg(
        avg("compound").alias("value")
    )
    return graph.propagate_labels(groups, seeds).toDF("symbol", "has_news", "mood")
