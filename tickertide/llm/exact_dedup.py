"""Skew-resistant exact deduplication using only built-in Spark functions.

Duplicates are aggregated in three stages: within each input task, within salted digest groups,
and across salts. The text is part of the grouping key at every stage, so the digest only controls
partitioning and a hash collision never merges different texts. For any one text, a task receives
at most one row per input task in the second stage and one row per salt in the third.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    coalesce,
    col,
    count,
    lit,
    max_by,
    sha2,
    spark_partition_id,
    struct,
    when,
)

from tickertide.llm.salting import NUM_SALTS, salted_join, salt_bitmask_agg, with_salt
from tickertide.workspace import materialize_as_table

DigestFunction = Callable[[Column], Column]


def sha256(text: Column) -> Column:
    """Return the SHA-256 digest of the UTF-8 encoded text as lowercase hex."""
    return sha2(text, 256)


def _with_content_digest(
    docs: DataFrame, digest_fn: DigestFunction, *extra_cols: Column
) -> DataFrame:
    text = coalesce(col("text"), lit(""))
    return docs.select(
        "doc_id", text.alias("content"), digest_fn(text).alias("digest"), *extra_cols
    )


def _aggregate_by_content(
    df: DataFrame, aggregates: Mapping[str, tuple[Column, Callable[[str], Column]]]
) -> DataFrame:
    """Aggregate to one row per text, given a (partial aggregate, merge function) per column."""
    # The result does not depend on how rows are split, so it is safe to salt by partition id.
    # This lets map-side aggregation collapse all of a task's duplicates into one row.
    task_salt = (spark_partition_id() % NUM_SALTS).alias("task_salt")
    partial_df = (
        df.select("*", task_salt)
        .groupBy("digest", "task_salt", "content")
        .agg(
            *(partial_agg.alias(name) for name, (partial_agg, _) in aggregates.items())
        )
    )
    return (
        partial_df.repartition("digest")
        .groupBy("digest", "content")
        .agg(
            *(merge_fn(name).alias(name) for name, (_, merge_fn) in aggregates.items())
        )
    )


def mark_exact_duplicates(
    docs: DataFrame, digest_fn: DigestFunction = sha256
) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``digest`` for each row.

    Among identical texts, the row with the largest id is kept; null ids rank last. Texts are
    compared in full without normalization, and null is treated as empty. Duplicate rows each count
    towards the group size and get the same result. Other columns are ignored, and empty input
    returns no rows.
    """
    salted_df = with_salt(_with_content_digest(docs, digest_fn), "doc_id")
    aggregated_df = _aggregate_by_content(
        salted_df,
        {
            "keep_id": (F.max("doc_id"), F.max),
            "group_size": (count("*"), F.sum),
            "salts": (salt_bitmask_agg(), bit_or),
        },
    )
    # The digest alone is a sufficient join key unless it collides, so keep the text only then.
    has_collision = count("*").over(Window.partitionBy("digest")) > 1
    groups_df = materialize_as_table(
        aggregated_df.withColumn("content", when(has_collision, col("content")))
    )
    collisions_df = groups_df.filter(col("content").isNotNull())
    marked_df = salted_join(
        salted_df, groups_df.filter(col("content").isNull()).drop("content"), ["digest"]
    )
    if not collisions_df.isEmpty():
        marked_df = marked_df.unionByName(
            salted_join(salted_df, collisions_df, ["digest", "content"])
        )
    is_kept = col("doc_id").eqNullSafe(col("keep_id")).alias("kept")
    return marked_df.select("doc_id", "keep_id", "group_size", is_kept, "digest")


def drop_exact_duplicates(
    docs: DataFrame, digest_fn: DigestFunction = sha256
) -> DataFrame:
    """Deduplicate by text, returning all columns of the row ``mark_exact_duplicates`` keeps.

    Exactly one row is kept even for duplicate rows, or identical texts whose ids are all null.
    """
    # Shuffle the text only once, in the grouping key. The id is wrapped in a struct so that null
    # ids can still be ordered.
    payload = struct("*").withField("text", col("text").isNotNull())
    candidate = struct(struct("doc_id").alias("rank"), payload.alias("row")).alias(
        "winner"
    )
    top_ranked = max_by("winner", "winner.rank")
    deduped_df = _aggregate_by_content(
        _with_content_digest(docs, digest_fn, candidate),
        {"winner": (top_ranked, lambda _: top_ranked)},
    )
    text = when(col("winner.row.text"), col("content"))
    return deduped_df.select(
        col("winner.row").withField("text", text).alias("row")
    ).select("row.*")
