"""Queries that find and count stock symbols in post titles."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tickertide.jobs.mentions import append_daily_mentions
from tickertide.operators import day_change, mention_audit, mentions, posts
from tickertide.operators.catalog import listed_symbols
from tickertide.operators.words import get_removal_words
from tickertide.sources.stored import MentionTable
from tickertide.sources.tables import InputSource, resolve_input_tables
from tickertide.workspace import new_scratch_path

DEFAULT_AS_OF = date(2021, 9, 2)


def recent_posts(
    spark: SparkSession, folder: InputSource, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Return the subreddit's posts since the start of the day before ``as_of``."""
    return posts.recent_posts(
        resolve_input_tables(spark, folder).recent_posts(as_of), as_of
    )


def clean_titles(spark: SparkSession, folder: InputSource) -> DataFrame:
    """Remove uppercase common words that could be mistaken for symbols from each title."""
    inputs = resolve_input_tables(spark, folder)
    return mentions.clean_titles(inputs.posts(), inputs.tokenizer())


def candidate_tokens(spark: SparkSession, folder: InputSource) -> DataFrame:
    """Extract uppercase tokens from each title as candidates for the catalog lookup."""
    inputs = resolve_input_tables(spark, folder)
    return inputs.tokenizer().post_tokens(inputs.posts())


def post_mentions(spark: SparkSession, folder: InputSource) -> DataFrame:
    """Count the mentions of each listed symbol in each post title."""
    inputs = resolve_input_tables(spark, folder)
    mentions_df = inputs.matcher().mentions(
        posts.with_post_date(inputs.posts()), "post_date"
    )
    return mentions_df.select("post_id", "symbol", "post_date", "mention_count")


def daily_mentions_boundary(
    spark: SparkSession,
    folder: InputSource,
    as_of: date = DEFAULT_AS_OF,
    output: str | None = None,
) -> DataFrame:
    """Run the mention job with day-boundary bucketing and return its output table."""
    target = MentionTable(spark, output or new_scratch_path(spark, "mentions"))
    append_daily_mentions(
        resolve_input_tables(spark, folder), target, as_of, day_mode="boundary"
    )
    return target.read()


def day_mode_difference(
    spark: SparkSession, folder: InputSource, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Return the daily counts that shift or are dropped under day-boundary bucketing."""
    inputs = resolve_input_tables(spark, folder)
    return day_change.day_mode_difference(inputs.recent_posts(as_of), inputs.matcher())


def daily_post_volume(spark: SparkSession, folder: InputSource) -> DataFrame:
    """Count total posts and posts with mentions per day. Outages appear as empty days."""
    inputs = resolve_input_tables(spark, folder)
    return mention_audit.daily_post_volume(inputs.posts(), inputs.matcher())


def unlisted_tokens(spark: SparkSession, folder: InputSource) -> DataFrame:
    """Return tokens with no catalog match, such as missing symbols and new slang."""
    inputs = resolve_input_tables(spark, folder)
    return mention_audit.unlisted_tokens(inputs.posts(), inputs.matcher())


def unmatchable_symbols(spark: SparkSession, folder: InputSource) -> DataFrame:
    """Return the catalog symbols that the extraction rules miss or undercount."""
    inputs = resolve_input_tables(spark, folder)
    removal_words = get_removal_words(inputs["common_words"], inputs["stop_words"])
    symbols = listed_symbols(inputs["assets"])
    return mention_audit.unmatchable_symbols(inputs.posts(), symbols, removal_words)


def mention_rule_comparison(spark: SparkSession, folder: InputSource) -> DataFrame:
    """Compare mention counts under the default and stricter rules to expose false positives."""
    inputs = resolve_input_tables(spark, folder)
    return mention_audit.mention_rule_comparison(inputs.posts(), inputs.matcher())
