"""Audits of mention counts: input volume, discarded tokens and gaps in the matching rules."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    length,
    lit,
    ltrim,
    posexplode,
    regexp_extract_all,
    sequence,
    when,
)

from tickertide.functions.text import NON_WHITESPACE, WORD_CHARACTER, find_all
from tickertide.operators.mentions import SymbolMatcher
from tickertide.operators.posts import with_post_date
from tickertide.workspace import materialize


def daily_post_volume(posts: DataFrame, matcher: SymbolMatcher) -> DataFrame:
    """Count rows, posts and mentions per day. Missing days are zero-filled to expose outages."""
    posts = with_post_date(posts)
    input_counts = materialize(
        posts.groupBy("post_date").agg(
            count("*").alias("row_count"), count_distinct("post_id").alias("post_count")
        )
    )
    mention_counts = (
        matcher.occurrences(posts, "post_date")
        .groupBy("post_date")
        .agg(count_distinct("post_id"), count("*"))
        .toDF("post_date", "mentioning_posts", "mention_count")
    )
    date_range = input_counts.agg(
        sequence(F.min("post_date"), F.max("post_date")).alias("days")
    )
    calendar = date_range.select(explode("days").alias("post_date"))
    return (
        calendar.join(input_counts, "post_date", "left")
        .join(mention_counts, "post_date", "left")
        .fillna(0)
    )


def unlisted_tokens(posts: DataFrame, matcher: SymbolMatcher) -> DataFrame:
    """Return tokens that are not listed symbols, with their counts and first and last dates."""
    tokens = matcher.tokenizer.token_counts(with_post_date(posts), "post_date")
    totals = tokens.groupBy("token").agg(
        F.sum("occurrences").alias("occurrences"),
        count("*").alias("post_count"),
        F.min("post_date").alias("first_date"),
        F.max("post_date").alias("last_date"),
    )
    return totals.join(matcher.symbols.rows.toDF("token"), "token", "left_anti")


def unmatchable_symbols(
    posts: DataFrame, symbols: DataFrame, removal_words: DataFrame
) -> DataFrame:
    """Return symbols that extraction misses or undercounts, with a reason and cashtag post count.

    ``symbols`` (the listed symbols) and ``removal_words`` must both be deduplicated.
    """
    symbol = col("symbol")
    reason = (
        when(~symbol.rlike(r"\A[A-Z]+\z"), "not_capitals")
        .when(col("word").isNotNull(), "removal_word")
        .when(length(symbol) == 1, "one_letter")
    )
    unmatchable = (
        symbols.join(removal_words, symbol == col("word"), "left")
        .select("symbol", reason.alias("reason"))
        .filter(col("reason").isNotNull())
    )
    cashtags = regexp_extract_all(
        "title", lit(rf"\$(?<!{NON_WHITESPACE}\$)({NON_WHITESPACE}*)"), 1
    )
    cashtag_counts = (
        posts.filter(col("title").contains("$"))
        .select("post_id", explode(cashtags).alias("symbol"))
        .groupBy("symbol")
        .agg(count_distinct("post_id").alias("tagged_posts"))
    )
    return unmatchable.join(cashtag_counts, "symbol", "left").fillna(
        {"tagged_posts": 0}
    )


def mention_rule_comparison(posts: DataFrame, matcher: SymbolMatcher) -> DataFrame:
    """Compare each symbol's mention count with its whole-word and cashtag counts."""
    words = find_all(col("title"), rf"\$?{WORD_CHARACTER}+")
    # Compute both tokenizations in one pass and aggregate them before joining to the catalog.
    tokenizations = posexplode(array("tokens", words)).alias("reading", "terms")
    term = col("term")
    is_word = col("reading") == 1
    counts = (
        matcher.tokenizer.post_tokens(posts, "title")
        .select(tokenizations)
        .select("reading", explode("terms").alias("term"))
        .groupBy(ltrim(term, lit("$")).alias("symbol"))
        .agg(
            count_if(~is_word).alias("mention_count"),
            count_if(is_word).alias("word_count"),
            count_if(term.startswith("$")).alias("cashtag_count"),
        )
    )
    return counts.join(matcher.symbols.rows, "symbol")
