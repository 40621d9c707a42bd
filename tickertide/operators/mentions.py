"""Extraction and counting of listed stock symbols in post titles."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, lit, posexplode_outer

from tickertide import schemas
from tickertide.functions.dates import utc_day
from tickertide.operators.catalog import listed_symbols, with_listings
from tickertide.operators.lookup import Lookup
from tickertide.operators.posts import with_post_date
from tickertide.operators.tokenizers import Tokenizer, build_tokenizer
from tickertide.workspace import materialize


@dataclass(frozen=True)
class SymbolMatcher:
    """Finds mentions, which are title tokens that exactly match a catalog symbol."""

    tokenizer: Tokenizer
    symbols: Lookup

    @classmethod
    def from_tables(
        cls, assets: DataFrame, common_words: DataFrame, stop_words: DataFrame
    ) -> SymbolMatcher:
        """Build a matcher from the catalog and two word lists, reusable across post tables."""
        tokenizer = build_tokenizer(common_words, stop_words)
        catalog = Lookup.measured(assets.select("symbol"))
        return cls(tokenizer, catalog.with_rows(listed_symbols(assets)))

    def listed(self, tokens: DataFrame) -> DataFrame:
        """Keep the rows whose ``token`` is in the catalog, renaming that column to ``symbol``."""
        candidates = tokens.withColumnRenamed("token", "symbol")
        return self.symbols.join_to(candidates, "symbol", "left_semi")

    def occurrences(self, posts: DataFrame, *extra_cols: str) -> DataFrame:
        """Return one row per mention, with ``post_id``, ``symbol`` and ``extra_cols``."""
        return self.listed(self.tokenizer.occurrences(posts, *extra_cols))

    def mentions(self, posts: DataFrame, *extra_cols: str) -> DataFrame:
        """Return one row per ``post_id`` and ``symbol``, with ``mention_count`` and ``extra_cols``."""
        counts = self.listed(self.tokenizer.token_counts(posts, *extra_cols))
        return counts.withColumnRenamed("occurrences", "mention_count")

    def count(self, posts: DataFrame, *group_cols: str) -> DataFrame:
        """Compute ``mention_count`` grouped by ``symbol`` and ``group_cols``."""
        occurrences = self.occurrences(posts, *group_cols)
        return occurrences.groupBy("symbol", *group_cols).agg(
            F.count("*").alias("mention_count")
        )

    def tally(self, post_tokens: DataFrame, *group_cols: str) -> tuple[DataFrame, int]:
        """Return the mention counts and row count of ``Tokenizer.post_tokens`` output in one pass."""
        is_first_position = coalesce("position", lit(0)) == 0
        totals = materialize(
            post_tokens.select(
                *group_cols, posexplode_outer("tokens").alias("position", "token")
            )
            .groupBy("token", *group_cols)
            .agg(
                F.count("*").alias("mention_count"),
                count_if(is_first_position).alias("posts"),
            )
        )
        return (
            self.listed(totals.drop("posts")),
            totals.agg(F.sum("posts")).first()[0] or 0,
        )


def total_mentions() -> Column:
    """Return an aggregate expression that sums ``mention_count`` and keeps the column name."""
    return F.sum("mention_count").alias("mention_count")


def clean_titles(posts: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Strip the removal words from each post's title and deduplicate the rows."""
    return tokenizer.cleaned(posts).distinct()


def tokenize_with_run_date(posts: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Return each post's ``tokens`` with its UTC creation date as ``run_date``."""
    dated_posts = posts.withColumn("run_date", utc_day(col("created_at")))
    return tokenizer.post_tokens(dated_posts, "run_date")


def count_by_calendar_day(posts: DataFrame, matcher: SymbolMatcher) -> DataFrame:
    """Count mentions per symbol and ``run_date``, the post's UTC creation date."""
    counts = matcher.count(with_post_date(posts), "post_date")
    return counts.withColumnRenamed("post_date", "run_date")


def as_daily_mentions(counts: DataFrame, assets: DataFrame) -> DataFrame:
    """Convert daily counts to the ``DAILY_MENTIONS`` schema, with one row per listing and day."""
    return with_listings(counts, assets).select(*schemas.DAILY_MENTIONS.names)
