"""Queries over the stored history of mentions and sentiment."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickertide.operators import catalog, signals, trends
from tickertide.sources.tables import InputSource, resolve_input_tables


def _load_history_tables(
    spark: SparkSession, folder: InputSource
) -> tuple[DataFrame, DataFrame]:
    inputs = resolve_input_tables(spark, folder)
    return inputs["mention_history"], inputs["sentiment_history"]


def mentions_with_sentiment(spark: SparkSession, folder: InputSource) -> DataFrame:
    """Join each symbol's daily mentions with its news sentiment."""
    return signals.mentions_with_sentiment(*_load_history_tables(spark, folder))


def sentiment_as_of_mentions(spark: SparkSession, folder: InputSource) -> DataFrame:
    """As-of join daily mentions to the latest news sentiment on or before each day."""
    return signals.sentiment_as_of_mentions(*_load_history_tables(spark, folder))


def mention_sentiment_lead_lag(spark: SparkSession, folder: InputSource) -> DataFrame:
    """Correlate each symbol's mentions and sentiment at leads and lags of up to three days."""
    return signals.compute_lead_lag_correlation(*_load_history_tables(spark, folder))


def market_mood_index(spark: SparkSession, folder: InputSource) -> DataFrame:
    """Compute a daily market-wide sentiment index."""
    return signals.compute_market_sentiment(*_load_history_tables(spark, folder))


def rolling_sentiment(spark: SparkSession, folder: InputSource) -> DataFrame:
    """Compute each ticker's trailing-week and exponentially weighted mean sentiment."""
    return trends.rolling_sentiment(
        resolve_input_tables(spark, folder)["sentiment_history"]
    )


def mention_spikes(spark: SparkSession, folder: InputSource) -> DataFrame:
    """Find days on which a stock's mentions spike above its trailing baseline."""
    return trends.mention_spikes(resolve_input_tables(spark, folder)["mention_history"])


def weekly_rank_movers(spark: SparkSession, folder: InputSource) -> DataFrame:
    """Rank symbols by weekly mentions and compute week-over-week rank changes."""
    return trends.weekly_rank_movers(
        resolve_input_tables(spark, folder)["mention_history"]
    )


def mention_streaks(spark: SparkSession, folder: InputSource) -> DataFrame:
    """Find runs of consecutive days on which each stock was mentioned."""
    return trends.mention_streaks(
        resolve_input_tables(spark, folder)["mention_history"]
    )


def exchange_rollup(spark: SparkSession, folder: InputSource) -> DataFrame:
    """Roll up mentions by exchange and month, with subtotals and a grand total."""
    return trends.exchange_rollup(
        resolve_input_tables(spark, folder)["mention_history"]
    )


def catalog_drift(spark: SparkSession, folder: InputSource) -> DataFrame:
    """Find stored listings orphaned by a rename or delisting in the asset catalog."""
    inputs = resolve_input_tables(spark, folder)
    return catalog.catalog_drift(inputs["mention_history"], inputs["assets"])
