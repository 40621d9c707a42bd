"""A live leaderboard from the raw post feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    inline,
    lit,
    pmod,
    shiftright,
    struct,
)
from pyspark.sql.types import ArrayType

from tickertide.operators import feed
from tickertide.operators.lookup import Lookup
from tickertide.operators.mentions import SymbolMatcher
from tickertide.operators.posts import DEFAULT_COMMUNITY, filter_by_community
from tickertide.operators.ranking import latest_per_key
from tickertide.schemas import LONG, STRING, TIMESTAMP, build_schema
from tickertide.sources.stored import InvalidLineTable, StoredTable, UpsertTable
from tickertide.streaming.base import StreamJob, with_cached_batch
from tickertide.workspace import materialize

# Post IDs increase over time, so a micro-batch spans only a few ID ranges. Ranges are assigned to
# partitions round-robin, which bounds the partition count regardless of the ID values.
_ID_RANGE_BITS = 20
_NUM_ID_PARTITIONS = 1024


class _CountedVersionTable(UpsertTable):
    schema = build_schema(
        post_id=LONG,
        landed_at=TIMESTAMP,
        line_id=LONG,
        mentions=ArrayType(build_schema(symbol=STRING, mention_count=LONG)),
        id_range=LONG,
    )
    key = ("post_id",)
    precedence = feed.VERSION_ORDER
    folders_by = "id_range"


class _SymbolTotalsTable(StoredTable):
    schema = build_schema(symbol=STRING, submission_count=LONG, post_count=LONG)
    key = ("symbol",)


class FeedLeaderboardJob(StreamJob):
    """Maintains mention counts per symbol over the latest version of each post in the feed.

    Each counted version is stored with its mentions. When a newer version arrives, exactly those
    mentions are retracted, even if the catalog or the word lists have changed in the meantime.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self.quarantine = InvalidLineTable(spark, f"{folder}/quarantine")
        self.versions = _CountedVersionTable(spark, f"{folder}/versions")
        self.totals = _SymbolTotalsTable(spark, f"{folder}/leaderboard")

    def run(
        self,
        lines: DataFrame,
        matcher: SymbolMatcher,
        community: str = DEFAULT_COMMUNITY,
    ) -> None:
        """Process the feed lines that arrived since the last run. Lines may be out of order."""

        def process_batch(batch_df: DataFrame, load_id: str) -> None:
            if self.totals.was_replaced_by(load_id):
                return
            self.quarantine.append_once(feed.invalid_lines(batch_df), load_id)
            self._apply(
                _with_mentions(feed.get_latest_versions(batch_df), matcher, community),
                load_id,
            )

        self._drain(
            "leaderboard", feed.decode_lines(lines), with_cached_batch(process_batch)
        )

    def read(self) -> DataFrame:
        """Return the mention and post counts per symbol."""
        return self.totals.read()

    def compact(self) -> None:
        """Remove superseded versions, unless an interrupted batch must still identify its rows."""
        if self.totals.was_replaced_by(max(self.versions.loads(), default="")):
            super().compact()

    def _apply(self, updates: DataFrame, load_id: str) -> None:
        id_range = pmod(shiftright("post_id", _ID_RANGE_BITS), lit(_NUM_ID_PARTITIONS))
        updates = materialize(updates.withColumn("id_range", id_range))
        stored_versions = self.versions.read_without(
            load_id, self.versions.days_of(updates)
        )
        matched_versions = Lookup.measured(updates.select("post_id")).join_to(
            stored_versions, "post_id", "left_semi"
        )
        counted = latest_per_key(
            matched_versions, ["post_id"], feed.VERSION_ORDER
        ).select(
            "post_id",
            struct(*feed.VERSION_ORDER).alias("counted_version"),
            col("mentions").alias("counted_mentions"),
        )
        is_newer = coalesce(
            struct(*feed.VERSION_ORDER) > col("counted_version"), lit(True)
        )
        new_versions = materialize(
            updates.join(counted, "post_id", "left").filter(is_newer)
        )
        totals = (
            self.totals.read()
            .unionByName(_compute_count_deltas(new_versions, "mentions", 1))
            .unionByName(_compute_count_deltas(new_versions, "counted_mentions", -1))
            .groupBy("symbol")
            .agg(
                *(
                    F.sum(name).alias(name)
                    for name in ("submission_count", "post_count")
                )
            )
        )
        self.versions.append_once(new_versions, load_id)
        self.totals.replace(totals.filter(col("post_count") > 0), load_id)


def _with_mentions(
    versions: DataFrame, matcher: SymbolMatcher, community: str
) -> DataFrame:
    mentions = (
        matcher.mentions(filter_by_community(versions, community))
        .groupBy("post_id")
        .agg(collect_list(struct("symbol", "mention_count")).alias("mentions"))
    )
    return versions.select("post_id", *feed.VERSION_ORDER).join(
        mentions, "post_id", "left"
    )


def _compute_count_deltas(
    versions: DataFrame, mentions_column: str, sign: int
) -> DataFrame:
    return versions.select(inline(mentions_column)).select(
        "symbol",
        (col("mention_count") * sign).alias("submission_count"),
        lit(sign).alias("post_count"),
    )
