"""Column expressions for rule-based sentiment scoring.

Based on Hutto and Gilbert, "VADER: A Parsimonious Rule-based Model for Sentiment
Analysis of Social Media Text", ICWSM 2014.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    count,
    get,
    least,
    lit,
    lower,
    octet_length,
    replace,
    rint,
    signum,
    sqrt,
    transform,
    when,
)

from tickertide.functions.text import NON_WHITESPACE, WHITESPACE, find_all

# Empirical constants from VADER.
ALL_CAPS_BOOST = 0.733
DEGREE_BOOST = 0.293
DEGREE_DECAY = {1: 1.0, 2: 0.95, 3: 0.9}
NEGATION_FACTOR = -0.74
CONTRAST_WORD = "but"
BEFORE_CONTRAST = 0.5
AFTER_CONTRAST = 1.5
EXCLAMATION_GAIN, MOST_EXCLAMATIONS = 0.292, 4
QUESTION_GAIN = 0.18
MOST_QUESTIONS = 3
MANY_QUESTIONS_GAIN = 0.96
NORMALIZATION_ALPHA = 15
MAX_VALENCE = 4

SCORE_DECIMALS = 4

# Tolerance for comparing sums, since values that cancel out leave floating-point error.
_TOLERANCE = 1e-9

_TOKEN_EDGE_PATTERN = rf"[^\p{{Punct}}{WHITESPACE}]"


def tokenize_headline(headline: Column) -> Column:
    """Split on whitespace, trim ASCII punctuation and keep tokens of at least two characters."""
    return find_all(
        coalesce(headline, lit("")),
        f"{_TOKEN_EDGE_PATTERN}{NON_WHITESPACE}*{_TOKEN_EDGE_PATTERN}",
    )


def lowercase_headline_tokens(headline: Column) -> Column:
    """Return the ``tokenize_headline`` tokens, lowercased to match the lexicon."""
    return transform(tokenize_headline(headline), lambda token: lower(token))


def _count_occurrences(char: str, text: Column) -> Column:
    return octet_length(text) - octet_length(replace(text, lit(char)))


def punctuation_boost(headline: Column) -> Column:
    """Return the sentiment intensity added by exclamation and question marks."""
    text = coalesce(headline, lit(""))
    boost_by_question_count = [
        0.0,
        0.0,
        *(n * QUESTION_GAIN for n in range(2, MOST_QUESTIONS + 1)),
    ]
    question_boost = get(lit(boost_by_question_count), _count_occurrences("?", text))
    exclamation_boost = (
        least(_count_occurrences("!", text), lit(MOST_EXCLAMATIONS)) * EXCLAMATION_GAIN
    )
    return exclamation_boost + coalesce(question_boost, lit(MANY_QUESTIONS_GAIN))


def degree_boost(kind: Column) -> Column:
    """Return the intensity adjustment: positive for boosters, negative for dampeners, else 0."""
    return (
        when(kind == "booster", 1).when(kind == "dampener", -1).otherwise(0)
        * DEGREE_BOOST
    )


def contrast_factor(position: Column, contrast_position: Column) -> Column:
    """Weight a token by its position relative to the first "but" (position -1 if absent)."""
    return (
        when((contrast_position < 0) | (position == contrast_position), 1.0)
        .when(position < contrast_position, BEFORE_CONTRAST)
        .otherwise(AFTER_CONTRAST)
    )


def compound_score(valence_sum: Column, gain: Column) -> Column:
    """Normalize a headline's summed token valences and punctuation gain to the range [-1, 1]."""
    raw_score = when(
        F.abs(valence_sum) > _TOLERANCE, valence_sum + signum(valence_sum) * gain
    ).otherwise(0.0)
    return F.round(
        raw_score / sqrt(raw_score * raw_score + NORMALIZATION_ALPHA), SCORE_DECIMALS
    )


def polarity_proportions(
    negative: Column, neutral: Column, positive: Column, gain: Column
) -> list[Column]:
    """Return ``neg``, ``neu`` and ``pos`` proportions, adding ``gain`` to the dominant polarity."""
    scores = {
        "neg": negative + when(negative - positive > _TOLERANCE, gain).otherwise(0.0),
        "neu": neutral,
        "pos": positive + when(positive - negative > _TOLERANCE, gain).otherwise(0.0),
    }
    total = scores["pos"] + scores["neg"] + scores["neu"]
    return [
        when(total > 0, score / total).otherwise(0.0).alias(name)
        for name, score in scores.items()
    ]


def mean_score(score: Column) -> Column:
    """Return an aggregate expression for the mean of compound scores.

    Scores are summed as fixed-point integers, so the result does not depend on partitioning.
    """
    scale = 10**SCORE_DECIMALS
    return F.sum(rint(score * scale).cast("long")) / (count(score) * scale)
