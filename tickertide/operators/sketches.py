"""Approximate aggregations using mergeable sketches, whose size does not grow with group size."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    count_if,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    xxhash64,
)

from tickertide.operators.mentions import SymbolMatcher
from tickertide.operators.posts import (
    arrival_delay,
    has_known_author,
    is_late,
    with_post_date,
)
from tickertide.operators.trends import DAYS_PER_WEEK, window_by_day

HEAVY_TOKEN_SHARE = 0.0015

# 2^14 HyperLogLog registers give a standard error of 0.8%.
_HLL_LG_CONFIG_K = 14
# The relative rank error of a quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 2_000
# A frequent-items sketch with m counters has a count error of at most 3.5 / m of all items.
_COUNTERS_PER_HEAVY_TOKEN = 20


def _approx_quantile_columns(
    value: Column, quantiles: Mapping[str, float]
) -> list[Column]:
    estimates = percentile_approx(value, list(quantiles.values()), _QUANTILE_ACCURACY)
    return [estimates[index].alias(name) for index, name in enumerate(quantiles)]


def estimate_rolling_reach(posts: DataFrame, matcher: SymbolMatcher) -> DataFrame:
    """Count posts and estimate daily and trailing-week distinct authors per symbol and day.

    Only posts with a known author are included.
    """
    authored_posts = with_post_date(posts.filter(has_known_author()))
    mentions = matcher.mentions(authored_posts, "post_date", "author")
    # Hash first: sketches ignore empty strings, which are valid author names here.
    author_sketch = hll_sketch_agg(xxhash64("author"), _HLL_LG_CONFIG_K)
    daily = mentions.groupBy("symbol", col("post_date").alias("run_date")).agg(
        count("*").alias("post_count"), author_sketch.alias("authors")
    )
    week_window = window_by_day("symbol", "run_date").rangeBetween(1 - DAYS_PER_WEEK, 0)
    return daily.withColumns(
        {
            "daily_authors": hll_sketch_estimate("authors"),
            "weekly_authors": hll_sketch_estimate(
                hll_union_agg("authors").over(week_window)
            ),
        }
    ).drop("authors")


def find_heavy_hitter_tokens(
    posts: DataFrame, matcher: SymbolMatcher, min_share: float = HEAVY_TOKEN_SHARE
) -> DataFrame:
    """Find tokens, listed symbols or not, that make up about ``min_share`` or more of all tokens.

    The count error is less than a fifth of that share.
    """
    max_items = int(1 / min_share) + 1
    sketch = call_function(
        "approx_top_k",
        col("token"),
        lit(2 * max_items),
        lit(max_items * _COUNTERS_PER_HEAVY_TOKEN),
    )
    heavy_hitters = (
        matcher.tokenizer.occurrences(posts)
        .agg(count("*").alias("total"), sketch.alias("top"))
        .select("total", inline("top").alias("token", "occurrences"))
        .filter(col("occurrences") >= col("total") * min_share)
    )
    return heavy_hitters.join(
        matcher.symbols.rows, col("token") == col("symbol"), "left"
    ).select("token", "occurrences", col("symbol").isNotNull().alias("is_listed"))


def summarize_arrival_delays(submissions: DataFrame) -> DataFrame:
    """Compute post counts, late-post counts and arrival delay quantiles per community and day."""
    posts = submissions.select(
        "post_id", "subreddit", "created_at", "retrieved_at"
    ).distinct()
    quantiles = {"p50_seconds": 0.5, "p90_seconds": 0.9, "p99_seconds": 0.99}
    return (
        with_post_date(posts)
        .groupBy("subreddit", "post_date")
        .agg(
            count("*").alias("post_count"),
            count_if(is_late()).alias("late_count"),
            *_approx_quantile_columns(arrival_delay(), quantiles),
        )
    )


def estimate_score_quantiles(scores: DataFrame) -> DataFrame:
    """Count headlines and estimate the p10, p50 and p90 ``compound`` scores per ticker."""
    return scores.groupBy("ticker").agg(
        count("*").alias("headline_count"),
        *_approx_quantile_columns(
            col("compound"), {"p10": 0.1, "p50": 0.5, "p90": 0.9}
        ),
    )
