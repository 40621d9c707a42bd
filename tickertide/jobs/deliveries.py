"""Incrementally update the mention and sentiment tables, processing only what a delivery affects."""

from __future__ import annotations

import logging
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from tickertide.jobs.ingest import ingest_page_files, validate_delivery_lines
from tickertide.jobs.sentiment import scorer_for
from tickertide.operators import feed, news
from tickertide.operators.changes import METRIC_KEYS, diff_metrics
from tickertide.operators.mentions import as_daily_mentions, count_by_calendar_day
from tickertide.operators.posts import DEFAULT_COMMUNITY, filter_by_community
from tickertide.operators.sentiment import TICKER_DAY, daily_sentiment
from tickertide.schemas import DATE, DOUBLE, INT, STRING, build_schema
from tickertide.sources import landed
from tickertide.sources.files import Folder
from tickertide.sources.manifest import FileBatch, FileManifest
from tickertide.sources.pages import FETCH_COLUMNS, FETCH_SCHEMA, PageTable
from tickertide.sources.posts import PostHistory, PostTable
from tickertide.sources.roster import TickerRoster
from tickertide.sources.stored import (
    InvalidLineTable,
    MentionTable,
    RejectedRowTable,
    SentimentTable,
    StoredTable,
)
from tickertide.sources.tables import InputTables
from tickertide.workspace import materialize

log = logging.getLogger(__name__)


class ChangeLog(StoredTable):
    """Audit log of every ``mentions`` or ``sentiment`` metric changed by a delivery."""

    schema = build_schema(
        delivery=INT,
        table_name=STRING,
        symbol=STRING,
        stored_date=DATE,
        old_value=DOUBLE,
        new_value=DOUBLE,
    )
    key = ("delivery", "table_name", *METRIC_KEYS)
    folders_by = "delivery"


class _ScoredPages(StoredTable):
    """Tracks the source page of each ticker's stored sentiment."""

    schema = FETCH_SCHEMA


class DeliveryRecords(Folder):
    """State directory with the delivery manifest, change log, quarantines and scored pages."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        super().__init__(spark, path)
        self.manifest = FileManifest(spark, f"{path}/manifest")
        self.change_log = ChangeLog(spark, f"{path}/change_log")
        self.invalid_lines = InvalidLineTable(spark, f"{path}/invalid_lines")
        self.rejected_rows = RejectedRowTable(spark, f"{path}/rejected_rows")
        self.scored_pages = _ScoredPages(spark, f"{path}/scored_pages")


@dataclass(frozen=True)
class _DeliveryLoader:
    """Runs the load steps for a single delivery.

    Each step logs its changes before applying them, which makes retries idempotent: a retry
    computes either the same changes, which are not logged twice, or none.
    """

    inputs: InputTables
    records: DeliveryRecords
    delivery: FileBatch

    def merge_posts(self, posts: PostTable, history: PostHistory | None) -> list[str]:
        """Upsert the posts and return the changed days, including those from earlier attempts."""
        file_counts = self.delivery.counts
        changed_days = self.delivery.notes("days")
        version_dfs = []
        if "posts" in file_counts:
            archive_df = landed.read_post_files(
                posts.spark, self.delivery.paths("posts")
            )
            version_dfs.append(feed.archive_versions(archive_df))
        if "feed" in file_counts:
            lines_df = self.delivery.feed_lines()
            quarantine = self.records.invalid_lines
            version_dfs.append(
                validate_delivery_lines(lines_df, quarantine, self.delivery)
            )
        if version_dfs:
            incoming_df = reduce(DataFrame.unionByName, version_dfs)
            posts.merge(incoming_df, changed_days)
            if history:
                history.add(incoming_df)
        return sorted(changed_days.finished())

    def recount(self, posts: DataFrame, days: list[str], target: MentionTable) -> None:
        counts_df = materialize(count_by_calendar_day(posts, self.inputs.matcher()))
        stored_df = (
            target.read_days(days)
            .groupBy("symbol", "run_date")
            .agg(F.max("mention_count"))
        )
        self._log("mentions", diff_metrics(stored_df, counts_df))
        target.replace_days(as_daily_mentions(counts_df, self.inputs["assets"]), days)

    def rescore(
        self,
        pages: PageTable,
        tickers: DataFrame,
        target: SentimentTable,
        full_rules: bool,
    ) -> None:
        """Parse only unscored pages and overwrite only the affected sentiment partitions."""
        fetches_df = pages.latest_fetches(tickers)
        scored_df = self.records.scored_pages.read()
        unscored_df = materialize(
            fetches_df.join(scored_df, list(FETCH_COLUMNS), "anti")
        )
        news_df = materialize(news.dated_rows(pages.pages_at(unscored_df)))
        self.records.rejected_rows.append_once(
            news.rejected_rows(news_df), self.delivery.load_id
        )
        sentiment_df = daily_sentiment(
            news.dated_headlines(news_df), scorer_for(self.inputs, full_rules)
        )
        up_to_date_df = fetches_df.join(scored_df, list(FETCH_COLUMNS), "semi").select(
            "ticker"
        )
        changes_df = materialize(
            diff_metrics(
                target.read().join(up_to_date_df, "ticker", "anti"), sentiment_df
            )
        )
        self._log("sentiment", changes_df)

        updates_df = changes_df.drop("old_value").toDF(*target.schema.names)
        affected_partitions = target.days_of(updates_df)
        unchanged_df = target.read_days(affected_partitions).join(
            updates_df, list(TICKER_DAY), "anti"
        )
        target.replace_days(
            unchanged_df.unionByName(updates_df.dropna()), affected_partitions
        )
        self.records.scored_pages.replace(fetches_df)

    def _log(self, table_name: str, changes_df: DataFrame) -> None:
        audit_columns = {
            "delivery": lit(self.delivery.number),
            "table_name": lit(table_name),
        }
        load_id = f"{self.delivery.load_id}/{table_name}"
        self.records.change_log.append_once(
            changes_df.withColumns(audit_columns), load_id
        )


def load_delivery(
    inputs: InputTables,
    posts: PostTable,
    pages: PageTable,
    mentions: MentionTable,
    sentiment: SentimentTable,
    records: DeliveryRecords,
    post_files: str | None = None,
    feed_files: str | None = None,
    page_files: str | None = None,
    community: str = DEFAULT_COMMUNITY,
    full_rules: bool = False,
    post_history: PostHistory | None = None,
) -> None:
    """Load newly landed files, update the mention and sentiment tables, and log the changes.

    The landing directories contain archived posts as Parquet, the feed's JSON lines and crawled
    pages; ``inputs`` provides the catalog and word lists. Days with new or edited posts are
    recounted from the post table, so it must contain all posts for those days. Tickers with a new
    latest page or a first mention are scored, and sentiment is deleted for tickers with no
    remaining mentions. If ``post_history`` is given, every delivered version is also added to it.

    Each run is recorded as one numbered delivery in the change log of ``records``. After a failure
    at any point, rerun with the same arguments: the interrupted delivery is completed first.
    """
    landing_dirs = {"posts": post_files, "feed": feed_files, "pages": page_files}
    if not (
        landing_dirs := {
            kind: directory for kind, directory in landing_dirs.items() if directory
        }
    ):
        raise ValueError("name at least one landing folder")
    inputs.check("assets", "common_words", "stop_words", "lexicon", "modifier_words")
    for delivery in records.manifest.deliveries(**landing_dirs):
        loader = _DeliveryLoader(inputs, records, delivery)
        if days := loader.merge_posts(posts, post_history):
            loader.recount(
                filter_by_community(posts.read_days(days), community), days, mentions
            )
            TickerRoster(mentions).update()
        ingest_page_files(delivery, pages)
        if days or "pages" in delivery.counts:
            loader.rescore(
                pages, TickerRoster(mentions).tickers(), sentiment, full_rules
            )
        file_count = sum(delivery.counts.values())
        log.info(
            "delivery %d: %d files changed %d days",
            delivery.number,
            file_count,
            len(days),
        )
