"""Related-stock recommendations based on authors' transitions between symbols."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, col, count, desc, explode, lit

from tickertide.operators.graph import symmetrise_edges
from tickertide.operators.lookup import Lookup
from tickertide.operators.mentions import SymbolMatcher
from tickertide.operators.posts import has_known_author
from tickertide.operators.ranking import top_n_per_group, with_global_row_number
from tickertide.workspace import materialize

RELATED_PER_SYMBOL = 5
MIN_AUTHORS = 5

# Weight of the popularity prior, as a pseudo-count of transitions.
_PRIOR_TRANSITIONS = 10


def _count_transitions(first_mentions: DataFrame) -> DataFrame:
    """Count how often two symbols are adjacent in an author's sequence of first mentions.

    Rows are numbered globally and self-joined to the next row of the same author. An author with n
    symbols yields n - 1 transitions, and even the most active is spread across tasks to avoid skew.
    """
    numbered = with_global_row_number(
        first_mentions, [asc("author"), asc("first_at"), asc("symbol")]
    )
    next_mentions = numbered.select(
        "author", (col("place") - 1).alias("place"), col("symbol").alias("target")
    )
    transitions = numbered.join(next_mentions, ["author", "place"]).select(
        col("symbol").alias("source"), "target", lit(1).alias("moves")
    )
    return symmetrise_edges(transitions).toDF("symbol", "related_symbol", "moves")


def related_symbols(
    posts: DataFrame,
    matcher: SymbolMatcher,
    top_n: int = RELATED_PER_SYMBOL,
    min_authors: int = MIN_AUTHORS,
) -> DataFrame:
    """Return the ``top_n`` related symbols for each symbol with at least ``min_authors`` authors.

    ``similarity`` is the transition count between two symbols plus a prior proportional to the
    related symbol's author count. Pairs without transitions rank by author count alone, so the
    observed pairs and the few most popular symbols are enough candidates for an exact top N.
    """
    first_mentions = materialize(
        matcher.occurrences(posts.filter(has_known_author()), "author", "created_at")
        .groupBy("author", "symbol")
        .agg(F.min("created_at").alias("first_at"))
    )
    author_counts = materialize(
        first_mentions.groupBy("symbol")
        .agg(count("*").alias("authors"))
        .filter(col("authors") >= min_authors)
    )
    eligible = Lookup.measured(author_counts)
    most_popular = author_counts.orderBy(desc("authors"), "symbol").limit(top_n + 1)
    fallbacks = lit([row.symbol for row in most_popular.collect()]).cast(
        "array<string>"
    )
    candidates = (
        _count_transitions(eligible.join_to(first_mentions, "symbol", "left_semi"))
        .unionByName(
            author_counts.select(
                "symbol",
                explode(fallbacks).alias("related_symbol"),
                lit(0).alias("moves"),
            )
        )
        .filter(col("symbol") != col("related_symbol"))
        .groupBy("symbol", "related_symbol")
        .agg(F.sum("moves").alias("moves"))
    )
    prior = (
        _PRIOR_TRANSITIONS
        * col("authors")
        / author_counts.agg(F.sum("authors")).scalar()
    )
    scored = (
        eligible.renamed("related_symbol", "authors")
        .join_to(candidates, "related_symbol")
        .withColumn("similarity", col("moves") + prior)
    )
    sort_order = [desc("similarity"), asc("related_symbol")]
    return top_n_per_group(scored, "symbol", sort_order, top_n).select(
        "symbol", "place", "related_symbol", "similarity"
    )
