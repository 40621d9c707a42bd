"""Time-window metrics relating posts to headlines about the same stock.

Headlines have minute precision, so both inputs can be aggregated by minute without loss. Rolling
windows are then partitioned by symbol and day, which avoids joining posts directly to headlines.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    explode,
    floor,
    last,
    lit,
    sequence,
    unix_seconds,
    when,
)
from pyspark.sql.window import WindowSpec

from tickertide.functions.dates import (
    SECONDS_PER_DAY,
    SECONDS_PER_MINUTE,
    time_bucket,
    utc_day,
)
from tickertide.functions.news import parse_published_at
from tickertide.operators.lookup import Lookup
from tickertide.workspace import materialize

REACTION_MINUTES = 60

_SYMBOL_MINUTE_KEYS = ("symbol", "minute")


def to_epoch_minute(timestamp_col: str) -> Column:
    """Convert a timestamp column to whole minutes since the Unix epoch, aliased as ``minute``."""
    return time_bucket(col(timestamp_col), SECONDS_PER_MINUTE).alias("minute")


def _minute_range_window(start: int, end: int) -> WindowSpec:
    return (
        Window.partitionBy("symbol", "day").orderBy("minute").rangeBetween(start, end)
    )


def _epoch_day(offset_minutes: int = 0) -> Column:
    return floor(
        (col("minute") + offset_minutes) * SECONDS_PER_MINUTE / SECONDS_PER_DAY
    )


def _with_rolling_windows(
    per_minute: DataFrame, windows: dict[str, Column]
) -> DataFrame:
    """Add columns computed over ``_minute_range_window``.

    Rows near midnight are temporarily replicated to the adjacent day so that windows can span days.
    """
    days = explode(
        sequence(_epoch_day(-REACTION_MINUTES), _epoch_day(REACTION_MINUTES))
    )
    windowed = per_minute.withColumn("day", days).withColumns(windows)
    return windowed.filter(col("day") == _epoch_day()).drop("day")


def get_timestamped_headlines(headlines: DataFrame) -> DataFrame:
    """Return ``headline_id``, ``symbol`` and ``published_at`` for headlines with a date and time."""
    published_at = parse_published_at(col("news_date"), col("news_time")).alias(
        "published_at"
    )
    return headlines.select(
        "headline_id", col("ticker").alias("symbol"), published_at
    ).dropna()


def posts_around_headlines(headlines: DataFrame, mentions: DataFrame) -> DataFrame:
    """Count the posts that mention each headline's stock in the hour before and the hour after.

    ``headlines`` is the output of ``get_timestamped_headlines``. ``mentions`` has one row per post
    and symbol, with ``created_at``.
    """
    headlines = headlines.withColumn("minute", to_epoch_minute("published_at"))
    events = mentions.select(
        "symbol", to_epoch_minute("created_at"), lit(True).alias("is_post")
    )
    events = events.unionByName(
        headlines.select(*_SYMBOL_MINUTE_KEYS, lit(False).alias("is_post"))
    )
    posts_before = F.sum("posts").over(_minute_range_window(-REACTION_MINUTES, -1))
    posts_after = F.sum("posts").over(_minute_range_window(0, REACTION_MINUTES - 1))
    reactions = materialize(
        events.groupBy(*_SYMBOL_MINUTE_KEYS)
        .agg(
            count_if("is_post").alias("posts"),
            bool_or(~col("is_post")).alias("has_news"),
        )
        .transform(
            _with_rolling_windows,
            {
                "posts_before": coalesce(posts_before, lit(0)),
                "posts_after": posts_after,
            },
        )
        .filter("has_news")
        .drop("posts", "has_news")
    )
    return (
        Lookup.measured(reactions)
        .join_to(headlines, _SYMBOL_MINUTE_KEYS)
        .withColumnRenamed("symbol", "ticker")
        .select("headline_id", "ticker", "published_at", "posts_before", "posts_after")
    )


def news_before_posts(headlines: DataFrame, mentions: DataFrame) -> DataFrame:
    """Return the mentions that have headlines in the preceding hour.

    Each row includes the headline count, the latest headline and the delay since its publication.
    ``headlines`` is the output of ``get_timestamped_headlines``. ``mentions`` has one row per post
    and symbol, with ``created_at``.
    """
    mentions = mentions.select(
        "post_id", "symbol", "created_at", to_epoch_minute("created_at")
    )
    events = headlines.select(
        "symbol", to_epoch_minute("published_at"), "headline_id"
    ).unionByName(
        mentions.select(*_SYMBOL_MINUTE_KEYS, "post_id"), allowMissingColumns=True
    )
    per_minute = events.groupBy(*_SYMBOL_MINUTE_KEYS).agg(
        count("post_id").alias("posts"),
        count("headline_id").alias("headlines"),
        F.max("headline_id").alias("last_id"),
    )
    past_hour = _minute_range_window(1 - REACTION_MINUTES, 0)
    news_minute = when(col("headlines") > 0, col("minute"))
    window_cols = {
        "headline_id": last("last_id", ignorenulls=True).over(past_hour),
        "headline_count": F.sum("headlines").over(past_hour),
        "news_minute": F.max(news_minute).over(past_hour),
    }
    recent_news = materialize(
        _with_rolling_windows(per_minute, window_cols)
        .filter((col("posts") > 0) & (col("headline_count") > 0))
        .select(*_SYMBOL_MINUTE_KEYS, *window_cols)
    )
    delay = unix_seconds("created_at") - col("news_minute") * SECONDS_PER_MINUTE
    return (
        Lookup.measured(recent_news)
        .join_to(mentions, _SYMBOL_MINUTE_KEYS)
        .withColumns({"delay_seconds": delay, "post_date": utc_day(col("created_at"))})
        .select(
            "post_id",
            "symbol",
            "headline_id",
            "headline_count",
            "delay_seconds",
            "post_date",
        )
    )
