"""Tokenizers that strip removal words from post titles and extract uppercase tokens.

A typical word list is compiled into one regex. Titles are then tokenized in the scan task, and only
each post's few tokens are shuffled for deduplication. A larger list stays in a DataFrame and is
joined to the titles. Both strategies produce the same result.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    collect_list,
    explode,
    get,
    lit,
    posexplode,
    sort_array,
    struct,
    xxhash64,
)

from tickertide.functions import titles
from tickertide.functions.text import WORD_CHARACTER
from tickertide.operators.lookup import Lookup
from tickertide.operators.words import get_removal_words
from tickertide.workspace import materialize

MAX_PATTERN_WORDS = 200_000

# An edited post has several titles under one ID, so the key includes the version.
_TITLE_KEY = ["post_id", "_version"]


class Tokenizer(ABC):
    """Strips removal words from titles and extracts uppercase tokens from the remaining text."""

    @abstractmethod
    def cleaned(self, posts: DataFrame, *extra_cols: str) -> DataFrame:
        """Return ``post_id``, ``extra_cols`` and ``clean_title``. Duplicate rows may remain."""

    def post_tokens(self, posts: DataFrame, *extra_cols: str) -> DataFrame:
        """Return one row per ``post_id``, with ``extra_cols`` and its ``tokens``."""
        return self._with_tokens(posts, *extra_cols).distinct()

    def occurrences(self, posts: DataFrame, *extra_cols: str) -> DataFrame:
        """Return one row per occurrence of a ``token`` in a post, with ``extra_cols``."""
        tokens = self._posts_with_tokens(posts, *extra_cols)
        return tokens.select("post_id", *extra_cols, explode("tokens").alias("token"))

    def token_counts(self, posts: DataFrame, *extra_cols: str) -> DataFrame:
        """Count the ``occurrences`` of each distinct ``token`` per post, keeping ``extra_cols``."""
        groups = explode(titles.group_repeated_words(col("tokens")))
        token = titles.get_group_word(col("_group"))
        occurrences = titles.group_size(col("_group"))
        return (
            self._posts_with_tokens(posts, *extra_cols)
            .withColumn("_group", groups)
            .select(
                "post_id",
                *extra_cols,
                token.alias("token"),
                occurrences.alias("occurrences"),
            )
        )

    def _with_tokens(self, posts: DataFrame, *extra_cols: str) -> DataFrame:
        # The generator blocks predicate pushdown, so later filters do not re-tokenize each title.
        tokens = explode(array(titles.capital_tokens(col("clean_title"))))
        return self.cleaned(posts, *extra_cols).select(
            "post_id", *extra_cols, tokens.alias("tokens")
        )

    def _posts_with_tokens(self, posts: DataFrame, *extra_cols: str) -> DataFrame:
        return (
            self._with_tokens(posts, *extra_cols)
            .filter(F.size("tokens") > 0)
            .distinct()
        )


@dataclass(frozen=True)
class PatternTokenizer(Tokenizer):
    """Strips removal words using a regex from ``build_removal_pattern``."""

    pattern: str

    def cleaned(self, posts: DataFrame, *extra_cols: str) -> DataFrame:
        clean_title = titles.clean_title(col("title"), self.pattern)
        return posts.select("post_id", *extra_cols, clean_title.alias("clean_title"))


@dataclass(frozen=True)
class TableTokenizer(Tokenizer):
    """Strips removal words by joining to a lookup table of any size.

    ``lengths`` holds the distinct lengths of the table's entries, in segments.
    """

    words: Lookup
    lengths: list[int]

    @classmethod
    def from_words(cls, words: DataFrame) -> TableTokenizer:
        """Build a tokenizer from distinct words.

        The collected list is small: n segments in total give fewer than sqrt(2n) distinct lengths.
        """
        words = materialize(words)
        lengths = (
            words.select(F.size(titles.split_on_word_boundaries(col("word"))))
            .distinct()
            .collect()
        )
        return cls(Lookup.measured(words), [length for (length,) in lengths] or [1])

    def cleaned(self, posts: DataFrame, *extra_cols: str) -> DataFrame:
        segments = titles.split_on_word_boundaries(col("title")).alias("_parts")
        version = xxhash64("title").alias("_version")
        segmented = materialize(
            posts.select("post_id", version, *extra_cols, segments).distinct()
        )
        spans = (
            self.words.join_to(self._candidates(segmented), "word", "left_semi")
            .groupBy(*_TITLE_KEY, "start")
            .agg(F.max("length").alias("length"))
            .groupBy(*_TITLE_KEY)
            .agg(sort_array(collect_list(struct("start", "length"))).alias("_spans"))
        )
        clean_title = titles.remove_spans(col("_parts"), coalesce("_spans", array()))
        joined = segmented.join(spans, _TITLE_KEY, "left")
        return joined.select("post_id", *extra_cols, clean_title.alias("clean_title"))

    def _candidates(self, segmented: DataFrame) -> DataFrame:
        """Generate segment n-grams of the given ``lengths`` with a word boundary at both ends."""
        start = col("start")
        length = col("length")
        size = F.size("_parts")

        def is_word(index: Column) -> Column:
            return get("_parts", index).rlike(rf"\A{WORD_CHARACTER}")

        ends_at_boundary = (start + length < size) | (
            (start + length == size) & is_word(size - 1)
        )
        word = array_join(F.slice("_parts", start + 1, length), "")
        return (
            segmented.select(
                *_TITLE_KEY, "_parts", posexplode("_parts").alias("start", "_first")
            )
            .withColumn("length", explode(lit(self.lengths)))
            .filter(((start > 0) | is_word(start)) & ends_at_boundary)
            .select(*_TITLE_KEY, "start", "length", word.alias("word"))
        )


def build_tokenizer(common_words: DataFrame, stop_words: DataFrame) -> Tokenizer:
    """Build a tokenizer that strips every entry in the ``word`` column of either table."""
    words = get_removal_words(common_words, stop_words)
    rows = words.take(MAX_PATTERN_WORDS + 1)
    if len(rows) > MAX_PATTERN_WORDS:
        return TableTokenizer.from_words(words)
    return PatternTokenizer(titles.build_removal_pattern({row.word for row in rows}))
