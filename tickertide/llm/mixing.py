"""Mix sources according to target weights, with exact word budgets.

Each document gets a pseudo-random hash key. Each source is range-partitioned on that key, the range
sizes are prefix-summed, and each range is sorted independently. This gives every document its word
offset within its source without any task processing a whole source. A source is repeated for as
many full epochs as fit in its budget, and the last epoch is truncated at the budget.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    create_map,
    explode,
    floor,
    get,
    greatest,
    least,
    length,
    lit,
    regexp_count,
    regexp_substr,
    sequence,
    shiftright,
    struct,
    try_element_at,
    when,
    xxhash64,
)

from tickertide.llm.repeats import deduplicate_rows
from tickertide.llm.words import WHITESPACE_PATTERN, WORD_PATTERN
from tickertide.operators.lookup import get_shuffle_partitions
from tickertide.operators.ranking import with_global_row_number
from tickertide.workspace import materialize_as_table

Weights = Mapping[str | None, float] | Sequence[float]

MAX_EPOCHS = 3

_ROWS_PER_RANGE = 500_000


def _random_key(seed: int) -> Column:
    return xxhash64(lit(seed), "doc_id", "source", "text").alias("key")


def _with_weight(sources: DataFrame, weights: Weights) -> DataFrame:
    values = list(weights.values() if isinstance(weights, Mapping) else weights)
    if not values or min(values) < 0:
        raise ValueError("give at least one weight, and none below 0")
    if isinstance(weights, Mapping):
        named_weights = [
            (name, float(weight))
            for name, weight in weights.items()
            if name is not None
        ]
        weight_map = create_map(
            *(lit(value) for pair in named_weights for value in pair)
        )
        weight = when(col("source.is_null"), weights.get(None)).otherwise(
            try_element_at(weight_map.cast("map<string, double>"), "source.name")
        )
        return sources.withColumn("weight", coalesce(weight, lit(0.0)))
    weight_array = lit([float(value) for value in values])
    weight = get(weight_array, ((col("place") - 1) % len(values)).cast("int"))
    return (
        with_global_row_number(sources, [col("source")])
        .withColumn("weight", weight)
        .drop("place")
    )


def _with_target_words(
    sources: DataFrame, total_words: int | None, max_epochs: float
) -> DataFrame:
    """Allocate the total by weight, redistributing any excess until no source exceeds its cap."""
    limit = col("source_size") * float(max_epochs)
    weight = col("weight")
    words_per_weight = 0.0
    while True:
        is_capped = limit < weight * words_per_weight
        corpus_words, capped_words, uncapped_weight = sources.agg(
            F.sum("source_size"),
            F.sum(when(is_capped, limit).otherwise(0.0)),
            F.sum(when(~is_capped, weight)),
        ).first()
        if not uncapped_weight:
            break
        new_ratio = (
            (corpus_words if total_words is None else total_words) - capped_words
        ) / uncapped_weight
        if new_ratio <= words_per_weight:
            break
        words_per_weight = new_ratio
    target = least(limit, weight * words_per_weight).alias("target")
    return sources.select("source", "source_size", target, floor(limit).alias("limit"))


def plan_mix(
    docs: DataFrame,
    weights: Weights,
    total_words: int | None = None,
    max_epochs: float = MAX_EPOCHS,
    seed: int = 0,
) -> DataFrame:
    """Compute the number of words to sample from each document, summed over all epochs.

    ``weights`` is either a mapping from source to weight (omitted sources get 0) or a sequence that
    is cycled over the sources in code point order, nulls last. ``total_words`` defaults to the
    corpus size and is allocated by weight. Each source is capped at ``max_epochs`` times its size.

    Returns ``doc_id``, ``source``, the random ``key``, ``size``, ``source_size``, the source's
    ``target`` and ``taken``. Per source, ``taken`` sums to the rounded target. A null source is
    treated as a separate source, and null or empty text has size 0. Rows are deduplicated on id,
    source and text, even if the id is null; ties on the key are broken by id. Long texts are
    counted in full. Other columns are ignored, and empty input returns no rows.
    """
    source = struct(
        col("source").isNull().alias("is_null"), col("source").alias("name")
    )
    size = coalesce(regexp_count("text", lit(WORD_PATTERN)), lit(0)).cast("long")
    doc_sizes = docs.select(
        "doc_id", source.alias("source"), _random_key(seed), size.alias("size")
    )
    doc_sizes = materialize_as_table(doc_sizes.distinct())
    num_ranges = max(
        4 * get_shuffle_partitions(docs.sparkSession),
        doc_sizes.count() // _ROWS_PER_RANGE,
    )
    doc_sizes = doc_sizes.withColumn(
        "range", shiftright("key", 64 - num_ranges.bit_length())
    )

    ranges = doc_sizes.groupBy("source", "range").agg(F.sum("size").alias("range_size"))
    sources = materialize_as_table(
        doc_sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    )
    targets = _with_target_words(
        _with_weight(sources, weights), total_words, max_epochs
    )
    cumulative_size = F.sum("range_size").over(
        Window.partitionBy("source").orderBy("range")
    )
    ranges = ranges.withColumn("offset", cumulative_size - col("range_size"))

    range_window = Window.partitionBy("source", "range").orderBy(
        "key", "doc_id", "size"
    )
    word_offset = col("offset") + F.sum("size").over(range_window) - col("size")
    budget = least(F.round("target").cast("long"), col("limit"))
    epoch_size = greatest("source_size", lit(1))
    remainder = budget % epoch_size
    full_epochs = F.round((budget - remainder) / epoch_size).cast("long")
    sampled_words = full_epochs * col("size") + greatest(
        lit(0), least(remainder - word_offset, col("size"))
    )
    return (
        doc_sizes.join(ranges.join(targets, "source"), ["source", "range"])
        .withColumn("taken", sampled_words)
        .withColumn("source", col("source.name"))
        .select("doc_id", "source", "key", "size", "source_size", "target", "taken")
    )


def mix(
    docs: DataFrame,
    weights: Weights,
    total_words: int | None = None,
    max_epochs: float = MAX_EPOCHS,
    seed: int = 0,
) -> DataFrame:
    """Return the rows sampled by ``plan_mix``, with all their columns, once per epoch.

    In each source, the document that crosses the budget is truncated after its last sampled word,
    and ``n_chars`` is updated if that column exists. Texts with no words are dropped.
    """
    plan = plan_mix(docs, weights, total_words, max_epochs, seed).filter(
        col("taken") > 0
    )
    join_key = struct(_random_key(seed), "doc_id")
    rows = docs.select(join_key.alias("id"), struct("*").alias("row"))
    sampled = deduplicate_rows(rows, col("row.doc_id"), "id").join(
        plan.select(struct("key", "doc_id").alias("id"), "size", "taken"), "id"
    )
    remaining_words = explode(sequence(col("taken"), lit(1), -col("size")))
    prefix_pattern = concat(
        lit(f"^(?:{WHITESPACE_PATTERN}*+{WORD_PATTERN}+){{"), col("left"), lit("}+")
    )
    truncated_text = regexp_substr(col("row.text"), prefix_pattern)
    truncated_row = col("row").withField("text", truncated_text)
    if "n_chars" in docs.columns:
        truncated_row = truncated_row.withField(
            "n_chars", length(truncated_text).cast(docs.schema["n_chars"].dataType)
        )
    row = when(col("left") < col("size"), truncated_row).otherwise(col("row"))
    return (
        sampled.withColumn("left", remaining_words)
        .select(row.alias("row"))
        .select("row.*")
    )
