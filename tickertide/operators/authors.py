"""Mention metrics by author and community, and detection of coordinated posting."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    coalesce,
    col,
    collect_list,
    count_distinct,
    count_if,
    desc,
    lag,
    lit,
    sort_array,
    stack,
    struct,
    unix_micros,
    when,
)

from tickertide.functions.dates import (
    SECONDS_PER_HOUR,
    MICROS_PER_SECOND,
    time_bucket,
    utc_day,
)
from tickertide.operators.mentions import SymbolMatcher, total_mentions
from tickertide.operators.posts import has_known_author, with_post_date
from tickertide.operators.ranking import top_n_per_group

SYMBOLS_PER_COMMUNITY = 10
MIN_COORDINATED_AUTHORS = 3


def _top_by_mentions(column: str) -> Column:
    """Aggregate to the ``column`` value with the most mentions, breaking ties by smallest value."""
    return F.min(struct(-col("mention_count"), column))[column]


def author_concentration(posts: DataFrame, matcher: SymbolMatcher) -> DataFrame:
    """Compute each symbol's known-author count, top author's share and Herfindahl index."""
    per_author = matcher.count(posts.filter(has_known_author()), "author")
    count = col("mention_count").cast("double")
    return per_author.groupBy("symbol").agg(
        total_mentions(),
        F.count("*").alias("author_count"),
        _top_by_mentions("author").alias("top_author"),
        (F.max(count) / F.sum(count)).alias("top_share"),
        (F.sum(count * count) / (F.sum(count) * F.sum(count))).alias("concentration"),
    )


def _build_gap_histogram(posts: DataFrame) -> DataFrame:
    """Count each author's ``posts`` by ``gap``, the microseconds since their previous post.

    To avoid sorting all of an author's posts in one task, they are grouped by timestamp, and gaps
    are computed per hour and counted by length. Few rows remain, since gaps summing to n have fewer
    than sqrt(2n) distinct lengths. Each hour's first gap is then computed from earlier hours.
    """
    created_at = col("created_at")
    hour_window = Window.partitionBy("author", "hour").orderBy(created_at)
    prior_hours_window = (
        Window.partitionBy("author")
        .orderBy("hour")
        .rangeBetween(Window.unboundedPreceding, -1)
    )
    gap_counts = (
        posts.groupBy("author", created_at)
        .agg((count_distinct("post_id") - 1).alias("ties"))
        .withColumn("hour", time_bucket(created_at, SECONDS_PER_HOUR))
        .withColumn(
            "gap",
            unix_micros(created_at) - unix_micros(lag(created_at).over(hour_window)),
        )
        .groupBy("author", "hour", "gap")
        .agg(F.count("*"), F.sum("ties"), F.max(created_at))
        .toDF("author", "hour", "gap", "posts", "ties", "created_at")
        .withColumn("before", F.max(created_at).over(prior_hours_window))
    )
    gap = coalesce("gap", unix_micros(created_at) - unix_micros("before"))
    starts_day = col("gap").isNull() & ~utc_day(created_at).eqNullSafe(
        utc_day(col("before"))
    )
    gap_row = (gap, "posts", starts_day)
    zero_gap_row = (lit(0).cast("long"), "ties", lit(False))
    stacked = stack(lit(2), *gap_row, *zero_gap_row).alias("gap", "posts", "starts_day")
    return gap_counts.select("author", stacked).filter(col("posts") > 0)


def _compute_posting_frequency(posts: DataFrame) -> DataFrame:
    """Compute post count, active days and exact median gap between consecutive posts per author."""
    gap = col("gap")
    author_window = Window.partitionBy("author")
    gap_count = F.sum(when(gap.isNotNull(), col("posts")))
    median_offset = col("past_half")
    median_low = F.min(when(median_offset >= 0, gap))
    median_high = F.min(when(median_offset > 0, gap))
    return (
        _build_gap_histogram(posts)
        .withColumn(
            "past_half",
            2 * gap_count.over(author_window.orderBy(gap))
            - gap_count.over(author_window),
        )
        .groupBy("author")
        .agg(
            F.sum("posts").alias("post_count"),
            count_if("starts_day").alias("active_days"),
            ((median_low + median_high) / (2 * MICROS_PER_SECOND)).alias(
                "median_gap_seconds"
            ),
        )
    )


def author_activity(posts: DataFrame, matcher: SymbolMatcher) -> DataFrame:
    """Return each author's posting frequency and most mentioned symbol."""
    posts = posts.filter(col("author").isNotNull())
    mention_stats = (
        matcher.count(posts, "author")
        .groupBy("author")
        .agg(
            total_mentions(),
            F.count("*").alias("symbol_count"),
            _top_by_mentions("symbol").alias("top_symbol"),
        )
    )
    return (
        _compute_posting_frequency(posts)
        .join(mention_stats, "author", "left")
        .fillna(0, ["mention_count", "symbol_count"])
        .select(
            "author",
            "post_count",
            "active_days",
            *mention_stats.columns[1:],
            "median_gap_seconds",
        )
    )


def community_leaderboards(
    submissions: DataFrame, matcher: SymbolMatcher, top_n: int = SYMBOLS_PER_COMMUNITY
) -> DataFrame:
    """Return each community's most mentioned symbols and their share of its total mentions."""
    counts = matcher.count(
        submissions.filter(col("subreddit").isNotNull()), "subreddit"
    )
    totals = counts.groupBy("subreddit").agg(F.sum("mention_count").alias("total"))
    top_symbols = top_n_per_group(
        counts, "subreddit", [desc("mention_count"), asc("symbol")], top_n
    )
    share = col("mention_count") / col("total")
    return top_symbols.join(totals, "subreddit").select(
        "subreddit", "place", "symbol", "mention_count", share.alias("share")
    )


def coordinated_posting(
    posts: DataFrame, matcher: SymbolMatcher, min_authors: int = MIN_COORDINATED_AUTHORS
) -> DataFrame:
    """Find stock-mentioning titles posted by at least ``min_authors`` known authors on one day.

    Identical titles have identical mentions, so only one post per qualifying group is tokenised.
    """
    known_author = when(has_known_author(), col("author")).alias("author")
    title_groups = (
        with_post_date(
            posts.select("post_id", "title", known_author, "created_at").distinct()
        )
        .groupBy("post_date", "title")
        .agg(
            F.min("post_id").alias("post_id"),
            count_distinct("author").alias("author_count"),
            F.count("*").alias("post_count"),
            F.min("created_at").alias("first_at"),
            F.max("created_at").alias("last_at"),
        )
        .filter(col("author_count") >= min_authors)
    )
    group_cols = ("post_date", "title")
    count_cols = ("author_count", "post_count")
    time_cols = ("first_at", "last_at")
    return (
        matcher.mentions(title_groups, *group_cols, *count_cols, *time_cols)
        .groupBy(*group_cols, *count_cols, *time_cols)
        .agg(
            sort_array(collect_list("symbol")).alias("symbols"),
            F.sum(col("mention_count") * col("post_count")).alias("mention_count"),
        )
        .select(*group_cols, "symbols", *count_cols, "mention_count", *time_cols)
    )
