"""Signals that combine forum mentions with news sentiment."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    covar_pop,
    datediff,
    last,
    posexplode,
    stddev_pop,
    try_divide,
    when,
)

from tickertide.operators.mentions import total_mentions
from tickertide.operators.trends import window_by_day

MAX_LAG_DAYS = 3
MIN_PAIRS = 10


def _build_daily_timeline(
    daily_mentions: DataFrame, daily_sentiment: DataFrame
) -> DataFrame:
    """Return the maximum count and the sentiment per ``symbol`` and ``run_date``, null if missing.

    Aggregating the union deduplicates reruns and combines both tables in a single shuffle.
    """
    mentions = daily_mentions.select("symbol", "run_date", "mention_count")
    sentiment = daily_sentiment.select(
        col("ticker").alias("symbol"), col("news_date").alias("run_date"), "compound"
    )
    return (
        mentions.unionByName(sentiment, allowMissingColumns=True)
        .groupBy("symbol", "run_date")
        .agg(
            F.max("mention_count").alias("mention_count"),
            F.max("compound").alias("compound"),
        )
    )


def mentions_with_sentiment(
    daily_mentions: DataFrame, daily_sentiment: DataFrame
) -> DataFrame:
    """Combine mentions and sentiment for every symbol and day present in either table."""
    timeline = _build_daily_timeline(daily_mentions, daily_sentiment)
    return timeline.withColumnRenamed("run_date", "signal_date").fillna(
        {"mention_count": 0}
    )


def sentiment_as_of_mentions(
    daily_mentions: DataFrame, daily_sentiment: DataFrame
) -> DataFrame:
    """As-of join daily mentions to the latest sentiment on or before each day, with its age."""
    as_of_window = window_by_day("symbol", "run_date")
    news_date = when(col("compound").isNotNull(), col("run_date"))
    return (
        _build_daily_timeline(daily_mentions, daily_sentiment)
        .select(
            "symbol",
            "run_date",
            "mention_count",
            last(news_date, ignorenulls=True).over(as_of_window).alias("news_date"),
            last("compound", ignorenulls=True).over(as_of_window).alias("compound"),
        )
        .filter(col("mention_count").isNotNull())
        .withColumn("age_days", datediff("run_date", "news_date"))
    )


def compute_lead_lag_correlation(
    daily_mentions: DataFrame,
    daily_sentiment: DataFrame,
    max_lag_days: int = MAX_LAG_DAYS,
    min_pairs: int = MIN_PAIRS,
) -> DataFrame:
    """Correlate daily mentions with the sentiment ``lag_days`` later, per symbol and lag."""
    symbol_window = window_by_day("symbol", "run_date")
    shifted_sentiment = [
        F.max("compound").over(symbol_window.rangeBetween(lag, lag))
        for lag in range(-max_lag_days, max_lag_days + 1)
    ]
    pairs = (
        _build_daily_timeline(daily_mentions, daily_sentiment)
        .withColumns({"x": col("mention_count"), "shifted": array(*shifted_sentiment)})
        .select("symbol", "x", posexplode("shifted").alias("n", "y"))
        .filter(col("x").isNotNull() & col("y").isNotNull())
    )
    has_variance = (F.min("x") < F.max("x")) & (F.min("y") < F.max("y"))
    pearson = try_divide(covar_pop("x", "y"), stddev_pop("x") * stddev_pop("y"))
    return (
        pairs.groupBy("symbol", (col("n") - max_lag_days).alias("lag_days"))
        .agg(
            F.count("*").alias("pair_count"),
            when(has_variance, pearson).alias("correlation"),
        )
        .filter(col("pair_count") >= min_pairs)
    )


def compute_market_sentiment(
    daily_mentions: DataFrame, daily_sentiment: DataFrame
) -> DataFrame:
    """Compute the daily mention-weighted mean sentiment of the stocks that have news."""
    count = col("mention_count")
    compound = col("compound")
    covered_mentions = F.sum(when(compound.isNotNull(), count).otherwise(0))
    return (
        _build_daily_timeline(daily_mentions, daily_sentiment)
        .filter(count.isNotNull())
        .groupBy("run_date")
        .agg(
            total_mentions(),
            covered_mentions.alias("covered_mentions"),
            try_divide(F.sum(count * compound), covered_mentions).alias("mood"),
        )
    )
