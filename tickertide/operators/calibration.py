"""Evaluation of sentiment scores against reader ratings at every neutral cutoff."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    desc,
    explode,
    greatest,
    lit,
    rint,
    row_number,
    signum,
    when,
)

from tickertide.functions.valence import SCORE_DECIMALS
from tickertide.operators.scoring import HeadlineScorer

TONES = {"negative": -1, "neutral": 0, "positive": 1}


def evaluate_cutoffs(headlines: DataFrame, scorer: HeadlineScorer) -> DataFrame:
    """Evaluate each ``cutoff``, in ten-thousandths: 0 and every rated headline's absolute score.

    Absolute scores at or below the cutoff are classified as neutral, the rest by sign. Each row has
    the prediction count per tone, the correct count and the macro F1. ``is_best`` flags the
    smallest cutoff with the highest accuracy. The result is empty if no headline is rated.

    Headlines are pre-aggregated by score and tone. Scores lie between -1 and 1, so the running sums
    cover at most 60,003 rows, regardless of the number of headlines.
    """
    tone, cutoff = col("tone"), col("cutoff")
    scores = scorer.scores(
        headlines.filter(tone.isin(*TONES.values())), "headline_id", "tone"
    )
    scaled_score = rint(col("compound") * 10**SCORE_DECIMALS).cast("int")
    histogram = scores.groupBy(
        F.abs(scaled_score).alias("size"), signum(scaled_score).alias("call"), tone
    ).count()
    histogram = histogram.withColumn(
        "cutoff", explode(array_distinct(array("size", lit(0))))
    )
    count = when(cutoff == col("size"), col("count"))

    def count_in_range(condition: Column, start: int, end: int) -> Column:
        window = Window.orderBy(cutoff).rangeBetween(start, end)
        return coalesce(F.sum(when(condition, count)).over(window), lit(0))

    def count_total(condition: Column) -> Column:
        return count_in_range(
            condition, Window.unboundedPreceding, Window.unboundedFollowing
        )

    def count_predictions(label: int, condition: Column) -> Column:
        if label:
            condition &= col("call") == label
        within_cutoff = count_in_range(
            condition, Window.unboundedPreceding, Window.currentRow
        )
        return count_total(condition) - within_cutoff if label else within_cutoff

    predicted = {label: count_predictions(label, lit(True)) for label in TONES.values()}
    true_positives = {
        label: count_predictions(label, tone == label) for label in TONES.values()
    }
    f1_scores = (
        2
        * true_positives[label]
        / greatest(predicted[label] + count_total(tone == label), lit(1))
        for label in TONES.values()
    )
    metrics = histogram.select(
        cutoff,
        *(predicted[label].alias(f"called_{name}") for name, label in TONES.items()),
        sum(true_positives.values()).alias("right_count"),
        (sum(f1_scores) / len(TONES)).alias("macro_f1"),
    ).distinct()
    rank = row_number().over(Window.orderBy(desc("right_count"), cutoff))
    return metrics.withColumn("is_best", rank == 1)
