"""Fetch lists, latest-fetch selection and crawl coverage for quote pages."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count_if,
    exists,
    lit,
    struct,
    timestamp_micros,
    unix_micros,
    when,
)

from tickertide.functions.dates import utc_day
from tickertide.functions.markup import news_table
from tickertide.functions.news import is_success, extract_page_ticker
from tickertide.operators.lookup import Lookup
from tickertide.workspace import limit_arrow_batch_size, materialize

DEFAULT_URL_PREFIX = "https://quotes.example.com/quote?t="


def tracked_tickers(daily_mentions: DataFrame) -> DataFrame:
    """Return the distinct symbols in the daily mentions table as ``ticker``."""
    return daily_mentions.select(col("symbol").alias("ticker")).distinct()


def fetch_list(tickers: DataFrame, url_prefix: str = DEFAULT_URL_PREFIX) -> DataFrame:
    """Build the quote page URL for each ticker."""
    return tickers.select("ticker", concat(lit(url_prefix), "ticker").alias("url"))


def _summarise_fetches(pages: DataFrame) -> DataFrame:
    """Count fetches and failures per ticker, with the time and ``page_id`` of the latest success."""
    succeeded = is_success(col("status"))
    summary = pages.groupBy(extract_page_ticker(col("page_key")).alias("ticker")).agg(
        F.count("*").alias("fetch_count"),
        count_if(~succeeded).alias("failed_count"),
        F.max(when(succeeded, struct("fetched_at", "page_id"))).alias("latest"),
    )
    return summary.select("ticker", "fetch_count", "failed_count", "latest.*")


def _fetched_in_any_range(time_ranges: list[tuple[int, int]]) -> Column:
    """Return whether ``fetched_at`` falls within any of the time ranges.

    Splitting the ranges in half recursively keeps the expression tree shallow.
    """
    if len(time_ranges) > 1:
        return _fetched_in_any_range(time_ranges[::2]) | _fetched_in_any_range(
            time_ranges[1::2]
        )
    bounds = [
        timestamp_micros(lit(micros))
        for time_range in time_ranges
        for micros in time_range
    ]
    return col("fetched_at").between(*bounds) if bounds else lit(False)


def _filter_selected_pages(selected: DataFrame, pages: DataFrame) -> DataFrame:
    """Filter ``pages`` to the selected fetches.

    One time range per selected day is pushed down to the scan, which skips other crawls' HTML.
    """
    micros = unix_micros("fetched_at")
    fetches = selected.dropna(subset="page_id")
    per_day = fetches.groupBy(utc_day(col("fetched_at")))
    daily_stats = per_day.agg(F.min(micros), F.max(micros), F.count("*")).collect()
    page_ids = Lookup.counted(
        fetches.select("page_id"), sum(count for *_, count in daily_stats)
    ).hinted()
    time_ranges = [(start, end) for _, start, end, _ in daily_stats]
    return pages.filter(_fetched_in_any_range(time_ranges)).join(
        page_ids, "page_id", "left_semi"
    )


def get_latest_pages(pages: DataFrame, tickers: DataFrame) -> DataFrame:
    """Return the latest successful fetch for each ticker, selected without reading any HTML."""
    selected = materialize(
        _summarise_fetches(pages).join(tickers, "ticker", "left_semi")
    )
    return _filter_selected_pages(selected, pages)


def page_coverage(pages: DataFrame, tickers: DataFrame) -> DataFrame:
    """Report whether each ticker's latest successful fetch has headlines and, if not, why."""

    def is_complete(row: Column) -> Column:
        return row["stamp"].isNotNull() & row["headline"].isNotNull()

    limit_arrow_batch_size(pages.sparkSession)
    summary = materialize(tickers.join(_summarise_fetches(pages), "ticker", "left"))
    headline_flags = _filter_selected_pages(summary, pages).select(
        extract_page_ticker(col("page_key")).alias("ticker"),
        exists(news_table(col("html")), is_complete).alias("has_headlines"),
    )
    outcome = (
        when(col("fetch_count").isNull(), "not_fetched")
        .when(col("page_id").isNull(), "failed")
        .when(col("has_headlines").isNull(), "no_table")
        .when(~col("has_headlines"), "no_headlines")
        .otherwise("ok")
    )
    return (
        summary.join(headline_flags, "ticker", "left")
        .select(
            "ticker", "fetch_count", "failed_count", "page_id", outcome.alias("outcome")
        )
        .fillna(0, ["fetch_count", "failed_count"])
    )
