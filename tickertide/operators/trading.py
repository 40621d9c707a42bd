"""Point-in-time signals per stock and trading day, using only data known before the close."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import time

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    date_add,
    floor,
    from_utc_timestamp,
    greatest,
    next_day,
    timestamp_seconds,
    unix_date,
    unix_seconds,
    weekday,
    when,
)

from tickertide.functions.dates import (
    SECONDS_PER_HOUR,
    SECONDS_PER_MINUTE,
    utc_day,
    utc_midnight,
)
from tickertide.functions.news import parse_published_at
from tickertide.functions.valence import mean_score
from tickertide.operators.mentions import SymbolMatcher
from tickertide.operators.posts import has_known_author
from tickertide.operators.scoring import HeadlineScorer

NEW_YORK_TIMEZONE = "America/New_York"
NEW_YORK_CLOSE = time(16)
LOOKBACK_TRADING_DAYS = 5

_TRADING_DAYS_PER_WEEK = 5
_SIGNAL_KEY = ["symbol", "trading_day"]


@dataclass(frozen=True)
class Market:
    """A Monday-to-Friday market with a local closing time. Holidays count as trading days."""

    time_zone: str = NEW_YORK_TIMEZONE
    closing_time: time = NEW_YORK_CLOSE

    def trading_day(self, known_at: Column) -> Column:
        """Return the first trading day that closes strictly after ``known_at``."""
        close = self.closing_time
        close_seconds = (
            close.hour * SECONDS_PER_HOUR
            + close.minute * SECONDS_PER_MINUTE
            + close.second
        )
        local_seconds = unix_seconds(from_utc_timestamp(known_at, self.time_zone))
        day = date_add(utc_day(timestamp_seconds(local_seconds - close_seconds)), 1)
        return when(weekday(day) < _TRADING_DAYS_PER_WEEK, day).otherwise(
            next_day(day, "Monday")
        )


def _trading_day_index(trading_day: Column) -> Column:
    """Return a consecutive trading day index in which Monday directly follows Friday."""
    week_index = floor((unix_date(trading_day) - weekday(trading_day)) / 7)
    return week_index * _TRADING_DAYS_PER_WEEK + weekday(trading_day)


def compute_forum_signals(
    posts: DataFrame, matcher: SymbolMatcher, market: Market
) -> DataFrame:
    """Count mentions and distinct authors per symbol and trading day.

    A post becomes available at the later of its creation and retrieval times.
    """
    day = market.trading_day(greatest("created_at", "retrieved_at"))
    mentions = matcher.occurrences(
        posts.withColumn("trading_day", day), "trading_day", "author"
    )
    per_author = mentions.groupBy(*_SIGNAL_KEY, "author").count()
    return per_author.groupBy(*_SIGNAL_KEY).agg(
        F.sum("count").alias("mention_count"),
        count_if(has_known_author()).alias("author_count"),
    )


def compute_news_signals(
    headlines: DataFrame, scorer: HeadlineScorer, market: Market
) -> DataFrame:
    """Compute the headline count and mean score per symbol and trading day.

    A headline without a publication time only becomes available at the end of its day.
    """
    date = col("news_date")
    known_at = coalesce(
        parse_published_at(date, col("news_time")), utc_midnight(date_add(date, 1))
    )
    dated_headlines = headlines.filter(date.isNotNull())
    scores = scorer.scores(
        dated_headlines, "headline_id", "ticker", "news_date", "news_time"
    )
    keys = col("ticker").alias("symbol"), market.trading_day(known_at).alias(
        "trading_day"
    )
    return scores.groupBy(*keys).agg(
        count("*").alias("headline_count"),
        mean_score(col("compound")).alias("compound"),
    )


def combine_signals(forum_signals: DataFrame, news_signals: DataFrame) -> DataFrame:
    """Full outer join forum and news signals, adding mentions over the prior five trading days."""
    lookback_window = (
        Window.partitionBy("symbol")
        .orderBy(_trading_day_index(col("trading_day")))
        .rangeBetween(-LOOKBACK_TRADING_DAYS, -1)
    )
    count_cols = ["mention_count", "author_count", "headline_count", "prior_mentions"]
    return (
        forum_signals.join(news_signals, _SIGNAL_KEY, "full")
        .withColumn("prior_mentions", F.sum("mention_count").over(lookback_window))
        .fillna(0, count_cols)
        .select(*_SIGNAL_KEY, *count_cols, "compound")
    )
