"""Sessionisation of each stock's posts into bursts separated by inactivity gaps.

A session window would send all posts about a stock to one task. To avoid that skew, posts are
pre-aggregated into fragments, one per stock and half hour, and only the fragments are sorted.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit

from tickertide.functions.dates import SECONDS_PER_MINUTE, seconds_between, time_bucket
from tickertide.operators.mentions import total_mentions

MAX_GAP_SECONDS = 30 * SECONDS_PER_MINUTE
MIN_BURST_POSTS = 3


def _merge_intervals(
    intervals: DataFrame, merge_key: Column, *group_cols: str
) -> DataFrame:
    return (
        intervals.withColumn("_together", merge_key)
        .groupBy("symbol", *group_cols, "_together")
        .agg(
            F.min("first_at").alias("first_at"),
            F.max("last_at").alias("last_at"),
            F.sum("post_count").alias("post_count"),
            total_mentions(),
        )
        .drop("_together")
    )


def build_burst_fragments(mentions: DataFrame, *group_cols: str) -> DataFrame:
    """Sum mentions (one row per post and symbol) over time buckets too short to span two bursts."""
    created_at = col("created_at")
    posts = mentions.withColumns(
        {"first_at": created_at, "last_at": created_at, "post_count": lit(1)}
    )
    return _merge_intervals(
        posts, time_bucket(created_at, MAX_GAP_SECONDS), *group_cols
    )


def merge_bursts(intervals: DataFrame, *group_cols: str) -> DataFrame:
    """Merge fragments or bursts up to ``MAX_GAP_SECONDS`` apart, per symbol and ``group_cols``."""
    window = Window.partitionBy("symbol", *group_cols).orderBy("first_at", "last_at")
    previous_end = F.max("last_at").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    exceeds_max_gap = seconds_between(previous_end, col("first_at")) > MAX_GAP_SECONDS
    flagged = intervals.withColumn("_after_silence", exceeds_max_gap)
    return _merge_intervals(
        flagged, count_if("_after_silence").over(window), *group_cols
    )
