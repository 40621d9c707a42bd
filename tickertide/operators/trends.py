"""Time series trends in mentions and sentiment.

Window functions here run on tables with one row per symbol and day, so partition size is bounded
by the date range, regardless of a stock's mention volume.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count_distinct,
    date_add,
    floor,
    grouping,
    lit,
    pmod,
    struct,
    trunc,
    try_divide,
    unix_date,
    when,
)
from pyspark.sql.window import WindowSpec

from tickertide.functions.dates import week_start
from tickertide.operators.mentions import total_mentions
from tickertide.operators.ranking import with_group_rank

DAYS_PER_WEEK = 7

SPIKE_BASELINE_DAYS = 28
SPIKE_MIN_MENTIONS = 10
SPIKE_FACTOR = 3

HALF_LIFE_DAYS = 7
_HALF_LIVES_PER_EPOCH = 100


def mentions_per_day(daily_mentions: DataFrame) -> DataFrame:
    """Keep the maximum count per symbol and day, so reruns and multiple listings count once."""
    return daily_mentions.groupBy("symbol", "run_date").agg(
        F.max("mention_count").alias("mention_count")
    )


def window_by_day(partition_col: str, date_col: str) -> WindowSpec:
    """Return a partitioned, date-ordered window with range frames measured in calendar days."""
    return Window.partitionBy(partition_col).orderBy(unix_date(date_col))


def mention_spikes(daily_mentions: DataFrame) -> DataFrame:
    """Find days with at least three times a symbol's mean mentions over the prior four weeks."""
    count = col("mention_count")
    prior_total = col("earlier")
    baseline_window = window_by_day("symbol", "run_date").rangeBetween(
        -SPIKE_BASELINE_DAYS, -1
    )
    first_eligible_date = daily_mentions.agg(
        date_add(F.min("run_date"), SPIKE_BASELINE_DAYS)
    ).scalar()
    baseline = prior_total / SPIKE_BASELINE_DAYS
    return (
        mentions_per_day(daily_mentions)
        .withColumn("earlier", coalesce(F.sum(count).over(baseline_window), lit(0)))
        .filter(col("run_date") >= first_eligible_date)
        .filter(count >= SPIKE_MIN_MENTIONS)
        .filter(count * SPIKE_BASELINE_DAYS >= prior_total * SPIKE_FACTOR)
        .withColumns({"baseline": baseline, "ratio": try_divide(count, baseline)})
        .drop("earlier")
    )


def weekly_rank_movers(daily_mentions: DataFrame) -> DataFrame:
    """Compute each symbol's weekly rank and its week-over-week change. Ties share a rank."""
    weekly = (
        mentions_per_day(daily_mentions)
        .groupBy(week_start(col("run_date")).alias("week_start"), "symbol")
        .agg(total_mentions())
    )
    prior_week = window_by_day("symbol", "week_start").rangeBetween(
        -DAYS_PER_WEEK, -DAYS_PER_WEEK
    )
    return (
        with_group_rank(weekly, "week_start", "mention_count")
        .select(
            *weekly.columns,
            "place",
            F.max("place").over(prior_week).alias("previous_place"),
        )
        .withColumn("rise", col("previous_place") - col("place"))
    )


def mention_streaks(daily_mentions: DataFrame) -> DataFrame:
    """Find the maximal runs of consecutive days on which each symbol was mentioned."""
    # Gaps and islands: date minus row number is constant within a streak, so it identifies one.
    row_number = F.row_number().over(window_by_day("symbol", "run_date"))
    peak_sort_key = struct(-col("mention_count"), "run_date")
    return (
        mentions_per_day(daily_mentions)
        .withColumn("streak", unix_date("run_date") - row_number)
        .groupBy("symbol", "streak")
        .agg(
            F.min("run_date").alias("first_date"),
            F.max("run_date").alias("last_date"),
            F.count("*").cast("int").alias("day_count"),
            total_mentions(),
            F.min(peak_sort_key)["run_date"].alias("peak_date"),
        )
        .drop("streak")
    )


def exchange_rollup(daily_mentions: DataFrame) -> DataFrame:
    """Roll up mentions by exchange and month, by exchange and overall, labelled by ``grain``."""
    monthly = daily_mentions.groupBy(
        "exchange", trunc("run_date", "month").alias("month_start"), "symbol"
    ).agg(total_mentions())
    grain = (
        when(grouping("exchange") == 1, "total")
        .when(grouping("month_start") == 1, "exchange")
        .otherwise("month")
    )
    totals = monthly.rollup("exchange", "month_start").agg(
        grain.alias("grain"),
        F.sum("mention_count").alias("submission_count"),
        count_distinct("symbol").alias("symbol_count"),
    )
    share = col("submission_count") / daily_mentions.agg(total_mentions()).scalar()
    return totals.select(
        "grain",
        "exchange",
        "month_start",
        "submission_count",
        "symbol_count",
        share.alias("share"),
    )


def rolling_sentiment(daily_sentiment: DataFrame) -> DataFrame:
    """Compute the trailing-week mean and exponentially weighted mean for each stored day.

    Using weights that grow with the date, rather than decay with age, makes the weighted mean a
    ratio of two running sums. Weights reset every epoch of 100 half-lives to prevent overflow. The
    previous epoch is carried over; anything older is far below double precision.
    """
    epoch_days = _HALF_LIVES_PER_EPOCH * HALF_LIFE_DAYS
    day = unix_date("news_date")
    week_window = window_by_day("ticker", "news_date").rangeBetween(
        1 - DAYS_PER_WEEK, 0
    )
    current_epoch = Window.partitionBy("ticker", "era").orderBy("news_date")
    prior_epoch = Window.partitionBy("ticker").orderBy("era").rangeBetween(-1, -1)

    def decayed_sum(term: Column) -> Column:
        carryover = (
            coalesce(F.sum(term).over(prior_epoch), lit(0.0))
            * 0.5**_HALF_LIVES_PER_EPOCH
        )
        return carryover + F.sum(term).over(current_epoch)

    weight = col("weight")
    return daily_sentiment.withColumns(
        {
            "days_with_news": F.count("*").over(week_window).cast("int"),
            "weekly_mean": avg("compound").over(week_window),
            "era": floor(day / epoch_days),
            "weight": F.pow(2.0, pmod(day, lit(epoch_days)) / HALF_LIFE_DAYS),
        }
    ).select(
        "ticker",
        "news_date",
        "days_with_news",
        "weekly_mean",
        (decayed_sum(weight * col("compound")) / decayed_sum(weight)).alias(
            "faded_mean"
        ),
    )
