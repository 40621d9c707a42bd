"""Queries that score the sentiment of archived headlines and forum post titles."""

from __future__ import annotations

from datetime import time

from pyspark.sql import DataFrame, SparkSession

from tickertide.jobs.research import export_signals
from tickertide.operators import sentiment, sketches
from tickertide.operators.full_rules import FullRuleScorer
from tickertide.operators.trading import NEW_YORK_TIMEZONE, NEW_YORK_CLOSE
from tickertide.sources.files import write_and_read
from tickertide.sources.stored import SignalTable
from tickertide.sources.tables import InputSource, resolve_input_tables
from tickertide.workspace import new_scratch_path


def headline_scores(spark: SparkSession, folder: InputSource) -> DataFrame:
    """Return each headline's sentiment score, from -1 to 1."""
    inputs = resolve_input_tables(spark, folder)
    return inputs.scorer().scores(inputs.spread("headlines"), "headline_id")


def headline_polarity_shares(spark: SparkSession, folder: InputSource) -> DataFrame:
    """Return each headline's score with its negative, neutral and positive proportions."""
    inputs = resolve_input_tables(spark, folder)
    return inputs.scorer().score_records(
        inputs.spread("headlines"), "headline_id", "ticker"
    )


def headline_scores_full_rules(spark: SparkSession, folder: InputSource) -> DataFrame:
    """Score each headline with the full rule set, including idioms, "least" and "never so"."""
    inputs = resolve_input_tables(spark, folder)
    return inputs.scorer(FullRuleScorer).scores(
        inputs.spread("headlines"), "headline_id"
    )


def archive_daily_sentiment(
    spark: SparkSession, folder: InputSource, output: str | None = None
) -> DataFrame:
    """Recompute the archive's daily sentiment, write it sorted by ticker and day, and return it."""
    inputs = resolve_input_tables(spark, folder)
    daily_df = sentiment.archive_daily_sentiment(
        inputs.spread("headlines"), inputs.scorer()
    )
    output = output or new_scratch_path(spark, "sentiment")
    return write_and_read(daily_df.orderBy(*sentiment.TICKER_DAY), output)


def forum_sentiment_vs_news(spark: SparkSession, folder: InputSource) -> DataFrame:
    """Compare forum sentiment with news sentiment for each stock and day."""
    inputs = resolve_input_tables(spark, folder)
    scorer = inputs.scorer()
    forum_df = sentiment.forum_sentiment(inputs.posts(), inputs.matcher(), scorer)
    news_df = sentiment.archive_daily_sentiment(inputs.spread("headlines"), scorer)
    return sentiment.beside_news(forum_df, news_df)


def weightiest_words(spark: SparkSession, folder: InputSource) -> DataFrame:
    """Return the top five lexicon words by weight in each ticker's headlines."""
    inputs = resolve_input_tables(spark, folder)
    return sentiment.weightiest_words(inputs.spread("headlines"), inputs["lexicon"])


def approx_score_quantiles(spark: SparkSession, folder: InputSource) -> DataFrame:
    """Estimate score quantiles per ticker to distinguish polarized news from neutral news."""
    inputs = resolve_input_tables(spark, folder)
    scores_df = inputs.scorer().scores(
        inputs.spread("headlines"), "headline_id", "ticker"
    )
    return sketches.estimate_score_quantiles(scores_df)


def backtest_signal_export(
    spark: SparkSession,
    folder: InputSource,
    time_zone: str = NEW_YORK_TIMEZONE,
    closing_time: time = NEW_YORK_CLOSE,
    output: str | None = None,
) -> DataFrame:
    """Write and return signals per stock and trading day, using data known before market close."""
    target = SignalTable(spark, output or new_scratch_path(spark, "signals"))
    export_signals(resolve_input_tables(spark, folder), target, time_zone, closing_time)
    return target.read()
