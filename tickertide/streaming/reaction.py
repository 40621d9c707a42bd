"""Join mentions from the post stream to news from the headline stream."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, explode, lit, when, xxhash64

from tickertide.functions.dates import (
    SECONDS_PER_MINUTE,
    time_bucket,
    utc_day,
    expand_days,
)
from tickertide.operators.lookup import Lookup
from tickertide.operators.mentions import SymbolMatcher
from tickertide.operators.reaction import (
    REACTION_MINUTES,
    news_before_posts,
    get_timestamped_headlines,
)
from tickertide.schemas import BOOLEAN, DATE, LONG, STRING, TIMESTAMP, build_schema
from tickertide.sources.stored import StoredTable, UpsertTable
from tickertide.streaming.base import StreamJob, with_cached_batch
from tickertide.workspace import materialize


class _EventTable(StoredTable):
    schema = build_schema(
        is_post=BOOLEAN, id=LONG, symbol=STRING, instant=TIMESTAMP, hour=LONG, day=DATE
    )
    key = ("is_post", "id", "symbol")
    folders_by = "day"


class _MatchTable(UpsertTable):
    schema = build_schema(
        post_id=LONG,
        symbol=STRING,
        headline_id=LONG,
        headline_count=LONG,
        delay_seconds=LONG,
        post_date=DATE,
    )
    key = ("post_id", "symbol")
    precedence = ("headline_count",)
    folders_by = "post_date"


class PostsAfterNewsJob(StreamJob):
    """Matches each mention to headlines about the same symbol from the preceding hour.

    Either side may arrive arbitrarily late, so a stream-stream join would need unbounded state for
    both streams, and it would emit every post-headline pair. Instead, both sides are appended to an
    event table, and each micro-batch recomputes only the affected (symbol, hour) buckets.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self.events = _EventTable(spark, f"{folder}/events")
        self.matches = _MatchTable(spark, f"{folder}/matches")

    def run(
        self, posts: DataFrame, headlines: DataFrame, matcher: SymbolMatcher
    ) -> None:
        """Match the posts and headlines that arrived since the last run."""

        def process_batch(batch_df: DataFrame, load_id: str) -> None:
            is_post = col("post_id").isNotNull()
            mentions = matcher.mentions(batch_df.filter(is_post), "created_at")
            news = _to_events(batch_df.filter(~is_post), "headline_id", "published_at")
            self._store(
                _to_events(mentions, "post_id", "created_at").unionByName(news), load_id
            )

        titles = posts.select("post_id", "created_at", "title")
        combined = titles.unionByName(
            get_timestamped_headlines(headlines), allowMissingColumns=True
        )
        self._drain("matches", combined, with_cached_batch(process_batch))

    def read(self) -> DataFrame:
        """Return the latest headline, headline count and delay per mention with recent news."""
        return self.matches.read().drop("post_date")

    def _store(self, new_events: DataFrame, load_id: str) -> None:
        new_events = materialize(new_events)
        if not (days := self.events.days_of(new_events)):
            return
        self.events.append_once(new_events, load_id)
        events = self.events.read_days(expand_days(days, -1, 1))
        events = events.withColumn("cell", _bucket_key(col("is_post")))
        buckets = Lookup.measured(materialize(_get_affected_buckets(new_events)))
        affected_events = materialize(
            buckets.join_to(events, "cell", "left_semi").distinct()
        )

        def select_events(is_post: bool, *column_names: str) -> DataFrame:
            df = affected_events.filter(col("is_post") == is_post)
            return df.select("id", "symbol", "instant").toDF(*column_names)

        news = select_events(False, "headline_id", "symbol", "published_at")
        mentions = select_events(True, "post_id", "symbol", "created_at")
        self.matches.upsert(news_before_posts(news, mentions))


def _to_events(df: DataFrame, id_column: str, timestamp_column: str) -> DataFrame:
    return df.select(
        lit(id_column == "post_id").alias("is_post"),
        col(id_column).alias("id"),
        "symbol",
        col(timestamp_column).alias("instant"),
        time_bucket(col(timestamp_column), REACTION_MINUTES * SECONDS_PER_MINUTE).alias(
            "hour"
        ),
        utc_day(col(timestamp_column)).alias("day"),
    )


def _bucket_key(is_post: Column | bool, hour_offset: int = 0) -> Column:
    """Hash (is_post, symbol, hour) into a join key. Collisions only cause extra recomputation."""
    return xxhash64(lit(is_post), "symbol", col("hour") + hour_offset)


def _get_affected_buckets(new_events: DataFrame) -> DataFrame:
    """Return bucket keys for posts whose match may change and all their candidate headlines."""
    base_keys = [_bucket_key(True), _bucket_key(False), _bucket_key(False, -1)]
    # A headline can also match posts in the next hour.
    next_keys = [
        when(~col("is_post"), _bucket_key(is_post, 1)) for is_post in (True, False)
    ]
    bucket_keys = explode(array(*base_keys, *next_keys)).alias("cell")
    return new_events.select(bucket_keys).dropna().distinct()
