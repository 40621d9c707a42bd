"""Queries that extract dated headlines from quote pages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickertide.jobs.publish import write_addresses
from tickertide.operators import news, pages
from tickertide.sources.stored import RejectedRowTable
from tickertide.sources.tables import InputSource, resolve_input_tables
from tickertide.workspace import materialize, new_scratch_path


def fetch_list(
    spark: SparkSession, folder: InputSource, output: str | None = None
) -> DataFrame:
    """Write and return the crawler's fetch list, with one URL per symbol in the mention history."""
    tickers_df = pages.tracked_tickers(
        resolve_input_tables(spark, folder)["mention_history"]
    )
    urls_df = pages.fetch_list(materialize(tickers_df))
    write_addresses(urls_df, output or new_scratch_path(spark, "fetch-list"))
    return urls_df


def page_coverage(spark: SparkSession, folder: InputSource) -> DataFrame:
    """Report whether the crawl returned usable news for each tracked ticker and, if not, why."""
    inputs = resolve_input_tables(spark, folder)
    tickers_df = pages.tracked_tickers(inputs["mention_history"])
    return pages.page_coverage(inputs.spread("quote_pages"), tickers_df)


def news_rows(spark: SparkSession, folder: InputSource) -> DataFrame:
    """Extract the raw news table rows from every successfully fetched page."""
    return news.news_rows(resolve_input_tables(spark, folder).spread("quote_pages"))


def dated_headlines(spark: SparkSession, folder: InputSource) -> DataFrame:
    """Parse news rows into headlines, forward-filling the date for rows that have only a time."""
    return news.page_headlines(
        resolve_input_tables(spark, folder).spread("quote_pages")
    )


def rejected_news_rows(
    spark: SparkSession, folder: InputSource, output: str | None = None
) -> DataFrame:
    """Quarantine the news rows that yield no dated headline and return them with the reason."""
    quarantine = RejectedRowTable(
        spark, output or new_scratch_path(spark, "quarantine")
    )
    dated_df = news.dated_rows(
        resolve_input_tables(spark, folder).spread("quote_pages")
    )
    quarantine.replace(news.rejected_rows(dated_df))
    return quarantine.read()


def syndicated_headlines(spark: SparkSession, folder: InputSource) -> DataFrame:
    """Find headlines shared by several tickers on one day, whose score feeds multiple series."""
    return news.syndicated_headlines(resolve_input_tables(spark, folder)["headlines"])
