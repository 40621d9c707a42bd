"""Daily sentiment, updated incrementally from a stream of quote pages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickertide.operators.ranking import latest_per_key
from tickertide.operators.scoring import HeadlineScorer
from tickertide.operators.sentiment import TICKER_DAY, sentiment_per_page
from tickertide.schemas import DATE, DOUBLE, LONG, STRING, TIMESTAMP, build_schema
from tickertide.sources.stored import UpsertTable
from tickertide.streaming.base import StreamJob


class _PageDayTable(UpsertTable):
    schema = build_schema(
        ticker=STRING,
        news_date=DATE,
        fetched_at=TIMESTAMP,
        page_id=LONG,
        headline_count=LONG,
        compound=DOUBLE,
    )
    key = TICKER_DAY
    precedence = ("fetched_at", "page_id")
    folders_by = "news_date"


class PageSentimentJob(StreamJob):
    """Scores pages as they arrive. Each (ticker, day) uses the latest fetch covering that day."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self.days = _PageDayTable(spark, f"{folder}/sentiment")

    def run(self, pages: DataFrame, scorer: HeadlineScorer) -> None:
        """Score the successfully fetched pages that arrived since the last run."""

        def process_batch(batch_df: DataFrame, _load_id: str) -> None:
            scores = sentiment_per_page(batch_df, scorer)
            self.days.upsert(
                latest_per_key(scores, self.days.key, self.days.precedence)
            )

        self._drain("sentiment", pages, process_batch)

    def read(self) -> DataFrame:
        """Return the sentiment per ticker and day, with the ID of its source page."""
        return self.days.read().drop("fetched_at")
