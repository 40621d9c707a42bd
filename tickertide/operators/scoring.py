"""Headline sentiment scoring from -1 to 1, using a lexicon and context rules.

Headlines are exploded into tokens with their neighbours, joined to the word lists and aggregated
again. As long as the lists can be broadcast, a headline's tokens stay in one task, so partial
aggregation sends one narrow row per headline through the only shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    count_if,
    exists,
    get,
    lit,
    lower,
    posexplode_outer,
    signum,
    size,
    transform,
    when,
)

from tickertide.functions import valence
from tickertide.functions.text import is_uppercase
from tickertide.operators.lookup import Lookup
from tickertide.operators.words import deduplicate_lexicon


@dataclass(frozen=True)
class HeadlineScorer:
    """Scores headlines with rules for all caps, degree words, negation, contrast and punctuation.

    The scoring methods read the ``headline`` column. Their ``keys`` must uniquely identify a row
    and may include additional columns to pass through.
    """

    lexicon: Lookup
    modifiers: Lookup

    @classmethod
    def from_tables(cls, lexicon: DataFrame, modifier_words: DataFrame) -> Self:
        """Build a scorer from raw lexicon rows and a table of boosters, dampeners and negators."""
        entries = deduplicate_lexicon(lexicon).select(
            col("token").alias("word"), "valence"
        )
        lookup = Lookup.measured(lexicon.select("token", "valence"))
        return cls(
            lookup.with_rows(entries),
            Lookup.measured(modifier_words.select("word", "kind")),
        )

    def scores(self, headlines: DataFrame, *keys: str) -> DataFrame:
        """Return each headline's keys and ``compound`` score, or 0 if no lexicon word matches."""
        token_values = self._token_values(headlines, keys)
        return token_values.groupBy(*keys).agg(self._compound())

    def score_records(self, headlines: DataFrame, *keys: str) -> DataFrame:
        """Return ``scores`` plus each headline's negative, neutral and positive proportions."""
        value = col("value")
        proportions = valence.polarity_proportions(
            negative=F.sum(when(value < 0, 1 - value).otherwise(0.0)),
            neutral=F.max("token_count") - count_if(value != 0),
            positive=F.sum(when(value > 0, value + 1).otherwise(0.0)),
            gain=F.max("gain"),
        )
        return (
            self._token_values(headlines, keys)
            .groupBy(*keys)
            .agg(*proportions, self._compound())
        )

    @staticmethod
    def _compound() -> Column:
        return valence.compound_score(F.sum("value"), F.max("gain")).alias("compound")

    def _token_values(self, headlines: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Compute each lexicon word's final ``value``, keeping at least one row per headline."""
        tokens = self.lexicon.join_to(self._token_rows(headlines, keys), "word", "left")
        is_first = coalesce("position", lit(0)) == 0
        tokens = tokens.filter(col("valence").isNotNull() | is_first)
        tokens = self._adjusted(self._look_back(tokens, self.modifiers, "kind"))
        contrast = valence.contrast_factor(col("position"), col("contrast_position"))
        return tokens.withColumn("value", coalesce(col("value") * contrast, lit(0.0)))

    def _token_rows(self, headlines: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Explode headlines to one row per token, with neighbours and headline-level features."""
        tokens = col("tokens")
        tokenized = headlines.select(
            *keys,
            self._tokens(col("headline")).alias("tokens"),
            valence.punctuation_boost(col("headline")).alias("gain"),
        )
        words = transform(tokens, lambda token: lower(token))
        headline_features = {
            "token_count": size(tokens),
            "is_mixed_case": exists(tokens, lambda token: ~is_uppercase(token)),
            "contrast_position": array_position(words, valence.CONTRAST_WORD) - 1,
        }
        return (
            tokenized.withColumns(headline_features)
            .select("*", posexplode_outer(tokens).alias("position", "token"))
            .withColumns(
                {"word": lower("token"), **self._neighbours(tokens, col("position"))}
            )
            .drop("tokens")
        )

    @staticmethod
    def _look_back(tokens: DataFrame, lookup: Lookup, prefix: str) -> DataFrame:
        """Add the lookup values of the preceding tokens as ``<prefix>_1`` to ``<prefix>_3``."""
        for distance in valence.DEGREE_DECAY:
            tokens = tokens.withColumn("_earlier", lower(f"before_{distance}"))
            entries = lookup.renamed("_earlier", f"{prefix}_{distance}")
            tokens = entries.join_to(tokens, "_earlier", "left")
        return tokens.drop("_earlier")

    def _tokens(self, headline: Column) -> Column:
        return valence.tokenize_headline(headline)

    def _neighbours(self, tokens: Column, position: Column) -> dict[str, Column]:
        return {f"before_{n}": get(tokens, position - n) for n in valence.DEGREE_DECAY}

    def _adjusted(self, tokens: DataFrame) -> DataFrame:
        """Add ``value``: the valence adjusted for all caps, degree words and negation."""
        base, value = col("valence"), col("value")
        tokens = tokens.withColumn(
            "value", base + signum(base) * all_caps_boost(col("token"))
        )
        for distance, decay in valence.DEGREE_DECAY.items():
            kind = col(f"kind_{distance}")
            boosted = value + signum(value) * valence.degree_boost(kind) * decay
            negated = when(kind == "negator", value * valence.NEGATION_FACTOR)
            tokens = tokens.withColumn("value", negated.otherwise(boosted))
        return tokens


def all_caps_boost(token: Column) -> Column:
    """Return the magnitude boost for an all-caps token in a mixed-case headline, otherwise 0."""
    is_emphasized = col("is_mixed_case") & is_uppercase(token)
    return when(is_emphasized, valence.ALL_CAPS_BOOST).otherwise(0.0)
