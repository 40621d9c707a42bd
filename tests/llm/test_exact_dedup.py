from __future__ import annotations

import re

import pytest
from pyspark.sql.functions import col, length, when

from tests.llm.corpora import create_documents_df, run_documents_sql, get_executed_plan
from tests.support import assert_same_rows
from tickertide.llm.exact_dedup import (
    drop_exact_duplicates,
    mark_exact_duplicates,
    sha256,
)
from tickertide.llm.queries import EXACT_DUPLICATES_SQL, exact_duplicate_groups

LONG_TEXT = "word " * 400_000
ROWS = [
    (1, "ab"),
    (2, "AB"),
    (3, "ab"),
    (3, "ab"),
    (4, ""),
    (5, None),
    (None, "ab"),
    (None, "no id"),
    (6, LONG_TEXT + "a"),
    (7, LONG_TEXT + "b"),
    (8, "ab "),
]


def length_digest(text):
    return length(text).cast("string")


def test_duplicate_groups_match_reference_sql(spark, tables):
    assert_same_rows(
        exact_duplicate_groups(spark, tables),
        run_documents_sql(tables, EXACT_DUPLICATES_SQL),
    )


@pytest.mark.parametrize("digest", [sha256, length_digest])
def test_compares_full_text_regardless_of_digest_collisions(
    spark, no_broadcasts, digest
):
    marked_df = mark_exact_duplicates(create_documents_df(spark, ROWS), digest)
    assert not re.search("Python|Pandas|Arrow", get_executed_plan(marked_df))
    assert_same_rows(
        marked_df.drop("digest"),
        [(1, 3, 4, False), (3, 3, 4, True), (3, 3, 4, True), (None, 3, 4, False)]
        + [(4, 5, 2, False), (5, 5, 2, True)]
        + [(doc_id, doc_id, 1, True) for doc_id in (2, None, 6, 7, 8)],
    )


@pytest.mark.parametrize("digest", [sha256, length_digest])
def test_keeps_one_unmodified_row_per_text(spark, digest):
    expected_rows = [ROWS[n] for n in (1, 2, 5, 7, 8, 9, 10)]
    assert_same_rows(
        drop_exact_duplicates(create_documents_df(spark, ROWS), digest),
        create_documents_df(spark, expected_rows),
    )


def test_handles_skewed_text_distribution(spark, no_broadcasts):
    text = when(col("id") % 3 == 0, "hot").otherwise(col("id").cast("string"))
    docs = spark.range(0, 3000, 1, 70).select(
        col("id").alias("doc_id"), text.alias("text")
    )
    groups_df = (
        mark_exact_duplicates(docs)
        .where("group_size > 1")
        .groupBy("keep_id", "group_size")
        .count()
    )
    assert_same_rows(groups_df, [(2997, 1000, 1000)])


def test_empty_table(spark):
    assert mark_exact_duplicates(create_documents_df(spark, [])).isEmpty()
