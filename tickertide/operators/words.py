"""Manually maintained word lists: title removal words and the sentiment lexicon."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    coalesce,
    col,
    count,
    count_if,
    length,
    lit,
    lower,
    max_by,
    upper,
    when,
)

from tickertide.functions.text import strip_whitespace
from tickertide.operators.ranking import with_global_row_number


def _normalize_word_lists(common_words: DataFrame, stop_words: DataFrame) -> DataFrame:
    common = common_words.select("word", lit(True).alias("is_common"))
    stop = stop_words.select("word", lit(False).alias("is_common"))
    entries = common.unionByName(stop).withColumn(
        "word", upper(strip_whitespace(col("word")))
    )
    return entries.filter(col("word") != "")


def get_removal_words(common_words: DataFrame, stop_words: DataFrame) -> DataFrame:
    """Return the distinct trimmed, uppercased words of both lists, excluding nulls and blanks."""
    return _normalize_word_lists(common_words, stop_words).select("word").distinct()


def build_removal_word_report(
    common_words: DataFrame, stop_words: DataFrame
) -> DataFrame:
    """Report each removal word's row count in each list and its match precedence."""
    is_common = col("is_common")
    counts = (
        _normalize_word_lists(common_words, stop_words)
        .groupBy("word")
        .agg(
            count_if(is_common).alias("common_count"),
            count_if(~is_common).alias("stop_count"),
        )
    )
    longest_first = [length("word").desc(), asc("word")]
    return with_global_row_number(counts, longest_first).withColumnRenamed(
        "place", "match_order"
    )


def deduplicate_lexicon(lexicon: DataFrame) -> DataFrame:
    """Keep the last non-null valence per token, with its ``line_no``.

    ``line_count`` is the number of lines with a non-null valence for that token.
    """
    return (
        lexicon.filter(col("valence").isNotNull())
        .groupBy("token")
        .agg(
            max_by("valence", "line_no").alias("valence"),
            count("*").alias("line_count"),
            F.max("line_no").alias("line_no"),
        )
    )


def deduplicate_modifiers(modifiers: DataFrame) -> DataFrame:
    """Deduplicate modifiers by lowercased word, setting ``kind`` to null if the rows conflict."""
    kind = coalesce(lower(strip_whitespace(col("kind"))), lit(""))
    resolved_kind = when(F.min(kind) == F.max(kind), F.min(kind)).alias("kind")
    return (
        modifiers.dropna(subset="word")
        .groupBy(lower("word").alias("word"))
        .agg(resolved_kind)
    )
