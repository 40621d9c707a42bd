"""Language identification by multinomial naive Bayes over hashed character n-grams.

Spark counts the n-grams of all labelled texts. The model is a single matrix of log-probabilities
with one row per language and one column per hash bucket, so its size is independent of the corpus
size. The matrix is broadcast, and each batch of texts is scored against it as a sparse matrix.
"""

from __future__ import annotations

import unicodedata
from collections import defaultdict
from collections.abc import Collection, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_position, col, lit

from tickertide.llm.batches import (
    map_batches,
    map_characters,
    apply_text_udf,
    split_by_bytes,
)
from tickertide.llm.words import sanitise_text
from tickertide.workspace import materialize_as_table

UNDETERMINED = "und"
MAX_NGRAM_ORDER = 4
BUCKET_BITS = 18
SMOOTHING = 0.1
MIN_SCORE = 0.5
MAX_MODEL_BYTES = 256 << 20

_SPACE = ord(" ")
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_LANGUAGES_PER_TASK = 16


def _normalize_character(character: str) -> int:
    """Return the lowercase code point of a letter or mark; map anything else to a space."""
    return (
        ord(character.lower()[0])
        if unicodedata.category(character)[0] in "LM"
        else _SPACE
    )


def build_ngram_matrices(
    texts: list[str], bits: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield a sparse text-by-bucket matrix per n-gram order, as row offsets and bucket indices.

    A bucket is listed once per occurrence. Positions where no complete n-gram starts are assigned
    the padding bucket ``2 ** bits``, which is ignored in training and scoring.
    """
    codes = map_characters([f" {text} " for text in texts], _normalize_character)
    lengths = np.array([len(text) + 2 for text in texts])
    starts = np.cumsum(lengths) - lengths
    keep_mask = codes != _SPACE
    keep_mask[1:] |= codes[:-1] != _SPACE
    keep_mask[starts] = True
    codes = codes[keep_mask]
    ends = np.cumsum(np.add.reduceat(keep_mask, starts, dtype=np.int64))
    starts = np.concatenate([[0], ends[:-1]])

    hashes = np.zeros(len(codes), np.uint32)
    for shift in range(min(MAX_NGRAM_ORDER, len(codes))):
        hashes[: len(codes) - shift] += codes[shift:]
        hashes *= _HASH_MULTIPLIER
        buckets = (hashes >> (32 - bits)).astype(np.intp)
        for offset_from_end in range(1, shift + 1):
            buckets[np.maximum(ends - offset_from_end, starts)] = 1 << bits
        yield starts, buckets


def _group_by_language(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[str, list[str]]]:
    for batch in batches:
        groups = (
            pa.table(batch)
            .group_by("lang", use_threads=False)
            .aggregate([("text", "list")])
        )
        for language, texts in zip(groups["lang"], groups["text_list"], strict=True):
            yield from (
                (language.as_py(), chunk.to_pylist())
                for chunk in split_by_bytes(texts.values)
            )


def _count_buckets(docs: DataFrame, bits: int) -> DataFrame:
    """Count n-gram occurrences per ``lang`` and hash ``bucket``."""

    def flush_counts(totals: dict[str, np.ndarray]) -> Iterator[list]:
        while totals:
            language, counts = totals.popitem()
            nonzero_buckets = np.flatnonzero(counts[:-1])
            yield [
                [language] * len(nonzero_buckets),
                nonzero_buckets,
                counts[nonzero_buckets],
            ]

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        totals = defaultdict(lambda: np.zeros((1 << bits) + 1, np.int64))
        for language, texts in _group_by_language(batches):
            for _, buckets in build_ngram_matrices(texts, bits):
                totals[language] += np.bincount(buckets, minlength=(1 << bits) + 1)
            if len(totals) > _LANGUAGES_PER_TASK:
                yield from flush_counts(totals)
        yield from flush_counts(totals)

    labelled_df = docs.filter(col("lang") != UNDETERMINED).select(
        "lang", sanitise_text().alias("text")
    )
    partial_counts_df = map_batches(
        labelled_df, count_partition, "lang string, bucket int, count long"
    )
    return partial_counts_df.groupBy("lang", "bucket").agg(
        F.sum("count").alias("count")
    )


def _collect_count_matrix(
    counts_df: DataFrame, bits: int
) -> tuple[list[str], np.ndarray]:
    """Return the sorted languages and their count matrix, with one extra row and padding bucket.

    Counts are collected to the driver a few languages at a time.
    """
    max_languages = MAX_MODEL_BYTES // (4 * ((1 << bits) + 1)) - 1
    languages = sorted(
        name for (name,) in counts_df.select("lang").distinct().take(max_languages + 1)
    )
    if len(languages) > max_languages:
        raise ValueError(
            f"{bits} bucket bits fit {max_languages} languages; each bit less doubles that"
        )
    matrix = np.zeros((len(languages) + 1, (1 << bits) + 1), np.float32)
    for start in range(0, len(languages), _LANGUAGES_PER_TASK):
        language_batch = languages[start : start + _LANGUAGES_PER_TASK]
        row_index = (
            array_position(lit(language_batch), col("lang")) + start - 1
        ).alias("row")
        entries = (
            counts_df.filter(col("lang").isin(language_batch))
            .select(row_index, "bucket", "count")
            .toArrow()
        )
        rows, buckets, counts = (column.to_numpy() for column in entries.columns)
        matrix[rows, buckets] = counts
    return languages, matrix


@dataclass(frozen=True)
class LanguageModel:
    """Sorted language codes and the log-probability of each hash bucket in each language.

    The last row is a uniform background distribution representing an unknown language. The prior
    over rows is uniform, so predictions are not biased towards the corpus's majority language.
    """

    languages: tuple[str, ...]
    log_probabilities: np.ndarray
    bits: int

    @classmethod
    def fit(
        cls, docs: DataFrame, bits: int = BUCKET_BITS, smoothing: float = SMOOTHING
    ) -> LanguageModel:
        """Train on the full ``text`` of every row whose ``lang`` is neither null nor "und".

        Duplicate rows are each counted, and empty input yields a model with no languages. Raises
        ``ValueError`` before collecting any counts if the model would exceed ``MAX_MODEL_BYTES``.
        The default ``bits`` supports up to 254 languages; lower it to support more.
        """
        languages, matrix = _collect_count_matrix(
            materialize_as_table(_count_buckets(docs, bits)), bits
        )
        language_rows, matrix[-1, :-1] = matrix[:-1, :-1], -np.log(1 << bits)
        is_seen = language_rows.any(axis=0)
        for row in language_rows:
            smoothed = row[is_seen].astype(float) + smoothing
            row[is_seen] = np.log(smoothed / smoothed.sum())
        # Smoothing buckets unseen in every language would favour the language with the least data.
        language_rows[:, ~is_seen] = language_rows.min(initial=0)
        return cls(tuple(languages), matrix, bits)

    def prediction(self, spark: SparkSession) -> Column:
        """Return a struct column with the predicted ``lang_pred`` and ``score`` for ``text``.

        The score is the posterior, temperature-scaled because each character is counted once per
        n-gram order. It is near 0 for text that resembles no known language. Ties go to the first
        language. Null text, text without letters, or a model with no languages yields "und" and 0.
        """
        broadcast_matrix = spark.sparkContext.broadcast(self.log_probabilities)
        labels = np.array([*self.languages, UNDETERMINED], object)
        bits = self.bits

        def predict_batch(batch: pa.Array) -> pa.Array:
            texts = batch.to_pylist()
            log_likelihoods = np.zeros((len(broadcast_matrix.value), len(texts)))
            for starts, buckets in build_ngram_matrices(texts, bits):
                for total, row in zip(
                    log_likelihoods, broadcast_matrix.value, strict=True
                ):
                    total += np.add.reduceat(row.take(buckets), starts, dtype=float)
            label_indices = np.full(len(texts), -1)
            scores = np.zeros(len(texts))
            if len(log_likelihoods) > 1:
                has_letters = np.array([any(map(str.isalpha, text)) for text in texts])
                odds = np.exp(
                    (log_likelihoods - log_likelihoods.max(axis=0)) / MAX_NGRAM_ORDER
                )[:, has_letters]
                label_indices[has_letters] = log_likelihoods[:-1, has_letters].argmax(
                    axis=0
                )
                scores[has_letters] = odds[:-1].max(axis=0) / odds.sum(axis=0)
            columns = [pa.array(labels[label_indices], pa.string()), pa.array(scores)]
            return pa.StructArray.from_arrays(columns, ["lang_pred", "score"])

        return apply_text_udf(spark, predict_batch, "lang_pred string, score double")

    def predict(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``lang_pred`` and ``score`` for each row.

        Duplicate rows and null ids are preserved. The prediction depends only on the text,
        regardless of its length. Other columns are ignored, and empty input returns no rows.
        """
        predictions_df = docs.select(
            "doc_id", self.prediction(docs.sparkSession).alias("found")
        )
        return predictions_df.select("doc_id", "found.*")

    def keep_identified(
        self,
        docs: DataFrame,
        min_score: float = MIN_SCORE,
        wanted: Collection[str] | None = None,
    ) -> DataFrame:
        """Filter to rows predicted to be in a ``wanted`` language with at least ``min_score``.

        Rows are returned unchanged. ``wanted`` defaults to all of the model's languages. A model
        with no languages only filters out texts that contain no letters.
        """
        if not self.languages:
            return docs.filter(col("text").rlike(r"\p{L}"))
        prediction = self.prediction(docs.sparkSession)
        is_wanted = prediction["lang_pred"].isin(
            list(self.languages if wanted is None else wanted)
        )
        return docs.filter(is_wanted & (prediction["score"] >= min_score))
