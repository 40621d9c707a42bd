"""Select the documents most similar to a target dataset using importance resampling (DSIR).

Follows Xie et al., "Data Selection for Language Models via Importance Resampling", NeurIPS 2023.
The corpus and the target are each modelled as a distribution over hashed word n-grams. A document's
weight is the log-likelihood ratio of the two, and Gumbel top-k sampling selects documents without
replacement.

Text is processed as UTF-8 bytes throughout. A single translation table lowercases it and replaces
separators with spaces before it is split into words. Each n-gram's CRC-32 is computed incrementally
from that of its prefix, so n-grams are never materialised. Logarithms are stored as fixed-point
integers (thousandths), so sums do not depend on the order of addition.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from itertools import repeat
from zlib import crc32

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    concat_ws,
    conv,
    desc,
    floor,
    left,
    lit,
    log,
    sha2,
    when,
)

from tickertide.llm.batches import map_batches, apply_text_udf
from tickertide.llm.words import sanitise_text
from tickertide.operators.lookup import broadcast_if_small
from tickertide.operators.ranking import with_global_row_number
from tickertide.workspace import materialize_as_table

NUM_BUCKETS = 10_000
MAX_BUCKETS = 1 << 22
MIN_WORDS = 20
SAMPLE_PERCENT = 10
SEED = 2024

_SCORE_SCALE = 1000

# Lowercases ASCII letters, keeps digits and non-ASCII bytes, and maps everything else to a space.
_WORD_TRANSLATION_TABLE = bytes(
    byte if byte >= 0x80 or chr(byte).isalnum() else ord(" ") for byte in range(256)
).lower()


@dataclass(frozen=True)
class HashedNgrams:
    """Feature extractor that hashes n-grams of 1 to ``longest`` words into ``buckets`` buckets."""

    longest: int = 1
    buckets: int = NUM_BUCKETS

    def __post_init__(self) -> None:
        if self.longest < 1 or not 1 <= self.buckets <= MAX_BUCKETS:
            raise ValueError(
                f"n-grams need at least one word, and 1 to {MAX_BUCKETS} buckets"
            )

    def of(self, text: bytes) -> tuple[int, list[int]]:
        """Return the text's word count and the bucket index of each of its n-grams."""
        words = text.translate(_WORD_TRANSLATION_TABLE).split()
        hashes = ngram_hashes = list(map(crc32, words))
        for prefix_len in range(1, self.longest):
            ngram_hashes = list(
                map(crc32, words[prefix_len:], map(crc32, repeat(b" "), ngram_hashes))
            )
            hashes = hashes + ngram_hashes
        num_buckets = self.buckets
        return len(words), [value % num_buckets for value in hashes]

    def of_each(self, texts: pa.Array) -> Iterator[tuple[int, list[int]]]:
        """Apply ``of`` to every text in a batch."""
        return map(self.of, texts.cast(pa.large_binary()).to_pylist())

    def counts(self, texts: DataFrame) -> list[int]:
        """Count features per bucket over all texts. Each task emits at most one row per bucket."""

        def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
            bucket_counts = Counter()
            for batch in batches:
                for _, buckets in self.of_each(batch[0]):
                    bucket_counts.update(buckets)
            yield [list(bucket_counts), list(bucket_counts.values())]

        partial_counts = map_batches(
            texts.select(sanitise_text()), count_partition, "bucket int, features long"
        )
        totals = dict(partial_counts.groupBy("bucket").agg(F.sum("features")).collect())
        return [totals.get(bucket, 0) for bucket in range(self.buckets)]


@dataclass(frozen=True)
class ImportanceModel:
    """Holds each bucket's target-to-corpus log-likelihood ratio in ``gains``, in thousandths."""

    features: HashedNgrams
    gains: list[int]

    @classmethod
    def fit(
        cls, docs: DataFrame, target: DataFrame, features: HashedNgrams = HashedNgrams()
    ) -> ImportanceModel:
        """Fit the model on the ``text`` column of both DataFrames, with add-one smoothing."""
        docs_counts = features.counts(docs)
        target_counts = features.counts(target)
        docs_total, target_total = (
            sum(counts) + features.buckets for counts in (docs_counts, target_counts)
        )
        ratios = (
            float(target_count + 1)
            * docs_total
            / (float(docs_count + 1) * target_total)
            for docs_count, target_count in zip(docs_counts, target_counts, strict=True)
        )
        return cls(
            features, [math.floor(_SCORE_SCALE * math.log(ratio)) for ratio in ratios]
        )

    def weigh(self, docs: DataFrame) -> DataFrame:
        """Compute the importance weight of each document.

        Returns ``doc_id``, ``n_words``, ``n_features`` and ``weight``, the mean log-likelihood
        ratio of the document's features, rounded down.
        """
        features = self.features
        broadcast_gains = docs.sparkSession.sparkContext.broadcast(self.gains)
        fields = ("n_words", "n_features", "weight")

        def compute_weights(texts: pa.Array) -> pa.Array:
            get_gain = broadcast_gains.value.__getitem__
            rows = [
                (
                    num_words,
                    len(buckets),
                    sum(map(get_gain, buckets)) // max(len(buckets), 1),
                )
                for num_words, buckets in features.of_each(texts)
            ]
            return pa.array(rows, pa.struct([(name, pa.int64()) for name in fields]))

        weights = apply_text_udf(
            docs.sparkSession,
            compute_weights,
            ", ".join(f"{name} long" for name in fields),
        )
        return docs.select("doc_id", weights.alias("weights")).select(
            "doc_id", "weights.*"
        )


def _gumbel_noise(seed: int) -> Column:
    """Derive Gumbel noise from the seed and ``doc_id`` only, so reruns and task retries agree."""
    digest = sha2(concat_ws(":", lit(seed), "doc_id"), 256)
    uniform = (conv(left(digest, lit(8)), 16, 10).cast("double") + 0.5) / 2.0**32
    return floor(-_SCORE_SCALE * log(-log(uniform)))


def _get_sample_size_and_cutoff(
    candidates: DataFrame, percent: float
) -> tuple[int, int]:
    """Return the sample size and the minimum score of a sampled row.

    Scores are logarithms in integer thousandths, so the collected histogram has under 120,000 rows.
    """
    histogram = sorted(candidates.groupBy("score").count().collect(), reverse=True)
    sample_size = remaining = math.floor(
        Fraction(str(percent)) * sum(n for _, n in histogram) / 100
    )
    for score, count in histogram:
        if (remaining := remaining - count) <= 0:
            return sample_size, score
    return 0, 0


def draw(
    docs: DataFrame,
    model: ImportanceModel,
    percent: float = SAMPLE_PERCENT,
    min_words: int = MIN_WORDS,
    seed: int = SEED,
) -> DataFrame:
    """Sample ``percent`` of the documents with at least ``min_words`` words, rounded down.

    Returns ``doc_id``, ``n_features``, ``weight``, ``score`` (weight plus noise), ``rank`` and
    ``n_words`` for every input row. Sampled rows are ranked from 1 by descending score, with ties
    broken by ascending id, nulls last. All other rows have a null rank.

    Null or empty texts have no features and a weight of 0, and long texts are not truncated.
    Duplicate rows count as separate documents with the same score. Other columns are ignored, and
    empty input produces no rows.
    """
    if not 0 <= percent <= 100:
        raise ValueError("the share to draw must lie between 0 and 100 percent")
    score = col("weight") + _gumbel_noise(seed)
    scored = materialize_as_table(model.weigh(docs).withColumn("score", score))
    is_long_enough = col("n_words") >= min_words
    sample_size, cutoff = _get_sample_size_and_cutoff(
        scored.filter(is_long_enough), percent
    )
    is_candidate = is_long_enough & (col("score") >= cutoff)
    ranked = with_global_row_number(
        scored.filter(is_candidate), [desc("score"), asc_nulls_last("doc_id")]
    )
    rank = when(col("place") <= sample_size, col("place")).cast("long").alias("rank")
    all_rows = ranked.unionByName(
        scored.filter(~is_candidate), allowMissingColumns=True
    )
    return all_rows.select("doc_id", "n_features", "weight", "score", rank, "n_words")


def resample(
    docs: DataFrame,
    model: ImportanceModel,
    percent: float = SAMPLE_PERCENT,
    min_words: int = MIN_WORDS,
    seed: int = SEED,
) -> DataFrame:
    """Return the rows whose ``doc_id`` was sampled, with all columns. Null ids are dropped."""
    sampled = (
        draw(docs, model, percent, min_words, seed)
        .dropna(subset="rank")
        .select("doc_id")
    )
    sampled_ids = broadcast_if_small(materialize_as_table(sampled))
    return docs.join(sampled_ids, docs["doc_id"] == sampled_ids["doc_id"], "left_semi")
