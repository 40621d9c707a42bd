"""Headline tone classifier trained on reader ratings, as an alternative to the fixed lexicon."""

from __future__ import annotations

import logging
from datetime import date

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    avg,
    coalesce,
    col,
    concat,
    instr,
    left,
    lit,
    lower,
    regexp_replace,
    replace,
    substr,
    when,
)

from tickertide.functions.text import find_all
from tickertide.functions.valence import CONTRAST_WORD
from tickertide.operators.ranking import bounded_sample
from tickertide.workspace import materialize

log = logging.getLogger(__name__)

TONES = (-1, 0, 1)

# Maximum number of rated headlines to train on. The model fits a weight for every term in them.
MAX_TRAINING_ROWS = 1_000_000

_MAX_VOCAB_SIZE = (1 << 31) - 1
_MAX_ITERATIONS = 20

_WORD_PATTERN = r"\p{L}+(?:'\p{L}+)?"
# Matches a negation and its three-word scope. Assumes a space precedes every word.
_NEGATION_PATTERN = r"( (?:no|not|never|neither|nor|cannot|hardly|without|[a-z]++'t)) (\S+) ?(\S*) ?(\S*)"


def is_rated() -> Column:
    """Check whether the headline has a valid ``tone`` label. Never evaluates to null."""
    return col("tone").isNotNull() & col("tone").isin(*TONES)


def has_tone_label(headlines: DataFrame, split_date: date) -> DataFrame:
    """Add ``data_split``: ``unrated``, else ``train`` before ``split_date``, else ``test``."""
    split = (
        when(~is_rated(), "unrated")
        .when(col("news_date") < split_date, "train")
        .otherwise("test")
    )
    return headlines.withColumn("data_split", split)


def _with_terms(headlines: DataFrame) -> DataFrame:
    """Tokenise headlines into ``terms``, prefixing words that are negated or precede a "but".

    Every headline has at least the empty term.
    """
    words = find_all(lower(coalesce("headline", lit(""))), _WORD_PATTERN)
    padded_text = concat(lit(" "), array_join(words, " "))
    text = col("_text")
    contrast_pos = instr("_text", f" {CONTRAST_WORD} ")
    before_contrast = replace(left(text, contrast_pos - 1), lit(" "), lit(" conceded:"))
    terms = F.split(concat(before_contrast, substr(text, contrast_pos)), " ")
    tagged_text = regexp_replace(
        padded_text, _NEGATION_PATTERN, "$1 not:$2 not:$3 not:$4"
    )
    return headlines.withColumn("_text", tagged_text).select(
        *headlines.columns, terms.alias("terms")
    )


def train_tone_model(
    rated: DataFrame, max_rows: int = MAX_TRAINING_ROWS
) -> PipelineModel:
    """Fit a multinomial logistic regression of ``tone`` on the terms of ``headline``."""
    label = (col("tone") - min(TONES)).cast("double").alias("label")
    sample = bounded_sample(rated, "headline_id", max_rows).hint(
        "rebalance", "headline_id"
    )
    examples = materialize(_with_terms(sample).select("terms", label))
    stages = [
        CountVectorizer(
            inputCol="terms",
            outputCol="features",
            vocabSize=_MAX_VOCAB_SIZE,
            binary=True,
        ),
        LogisticRegression(
            family="multinomial",
            regParam=1 / examples.count(),
            standardization=False,
            maxIter=_MAX_ITERATIONS,
        ),
    ]
    return Pipeline(stages=stages).fit(examples)


def predict_tone(model: PipelineModel, headlines: DataFrame) -> DataFrame:
    """Add ``predicted_tone``, based only on the headline text."""
    tone = (col("prediction").cast("int") + min(TONES)).alias("predicted_tone")
    return model.transform(_with_terms(headlines)).select(*headlines.columns, tone)


def accuracy(predictions: DataFrame) -> float | None:
    """Return the prediction accuracy on rated rows, or None if there are none."""
    is_correct = (col("predicted_tone") == col("tone")).cast("int")
    return predictions.filter(is_rated()).agg(avg(is_correct)).first()[0]


def train_and_predict_tones(
    headlines: DataFrame,
    split_date: date,
    model_path: str,
    max_rows: int = MAX_TRAINING_ROWS,
) -> DataFrame:
    """Train on rated rows before ``split_date``, save the model, and reload it to score all rows.

    If the training set is empty, no model is saved and every headline is predicted as neutral.
    """
    dataset = has_tone_label(headlines, split_date)
    train = dataset.filter(col("data_split") == "train")
    if train.isEmpty():
        log.warning("no rated headline before %s to learn from", split_date)
        predictions = dataset.withColumn("predicted_tone", lit(0))
    else:
        train_tone_model(train, max_rows).save(model_path)
        predictions = predict_tone(PipelineModel.load(model_path), dataset)
    test = predictions.filter(col("data_split") == "test")
    log.info("accuracy on the test rows: %s", accuracy(test))
    return predictions.select("headline_id", "data_split", "tone", "predicted_tone")
