"""Valences for trading jargon missing from the general lexicon, learned from rated headlines."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    asc,
    avg,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
)

from tickertide.functions.valence import MAX_VALENCE, lowercase_headline_tokens
from tickertide.models.ridge import fit_ridge
from tickertide.models.tone import is_rated
from tickertide.operators.ranking import with_global_row_number
from tickertide.operators.words import deduplicate_lexicon

MIN_RATED_HEADLINES = 5

# Ridge penalty, expressed as the headline count at which a coefficient is shrunk by half.
_PRIOR_HEADLINES = 3


def learn_jargon_valences(
    headlines: DataFrame, lexicon: DataFrame, modifier_words: DataFrame
) -> DataFrame:
    """Return the rated headline count, mean tone and valence of frequent out-of-vocabulary words.

    Valence comes from the word's coefficient in a ridge regression of tone on all words, which
    controls for co-occurring words. It is clipped to [-1, 1] and scaled by ``MAX_VALENCE``.
    """
    terms = array_distinct(lowercase_headline_tokens(col("headline"))).alias("terms")
    rated = headlines.filter(is_rated()).select(terms, col("tone").alias("label"))
    known_tokens = (
        deduplicate_lexicon(lexicon)
        .select("token")
        .union(modifier_words.select("word"))
    )
    jargon = (
        rated.select(explode("terms").alias("token"), "label")
        .groupBy("token")
        .agg(count("*").alias("rated_count"), avg("label").alias("mean_tone"))
        .filter(col("rated_count") >= MIN_RATED_HEADLINES)
        .join(known_tokens, "token", "left_anti")
    )
    weights = fit_ridge(rated, _PRIOR_HEADLINES).withColumnRenamed("term", "token")
    valence = greatest(lit(-1), least(lit(1), "weight")) * MAX_VALENCE
    return jargon.join(weights, "token").select(
        *jargon.columns, valence.alias("valence")
    )


def as_lexicon_lines(jargon: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Convert learned words to lexicon rows, numbered after the lexicon's last ``line_no``."""
    max_line_no = coalesce(lexicon.agg(F.max("line_no")).scalar(), lit(0))
    numbered = with_global_row_number(jargon.select("token", "valence"), [asc("token")])
    return numbered.select(
        (col("place") + max_line_no).alias("line_no"), "token", "valence"
    )
