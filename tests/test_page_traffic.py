"""A large crawl is written without shuffling its HTML, to files that can be parsed in parallel."""

from __future__ import annotations

import pytest
from pyspark.sql.functions import array_join, col, expr, format_string, lit

from tests.metrics import task_totals
from tests.support import assert_same_rows, at
from tickertide.sources.pages import PageTable

NUM_PARTITIONS = 4


def create_pages_df(spark, num_pages: int):
    # Use SHA-256 digests as 6,400 bytes of synthetic HTML that compresses poorly.
    digests = expr("transform(sequence(1, 100), n -> sha2(concat(id, ' ', n), 256))")
    return spark.range(num_pages, numPartitions=NUM_PARTITIONS).select(
        col("id").alias("page_id"),
        format_string("T%d", "id").alias("page_key"),
        lit(at("2021-07-01")).alias("fetched_at"),
        lit(200).alias("status"),
        array_join(digests, "").alias("html"),
    )


@pytest.fixture
def table(spark, tmp_path):
    return PageTable(spark, f"{tmp_path}/pages")


def test_large_crawl_is_written_without_shuffling_html(spark, table, tmp_path):
    pages = create_pages_df(spark, 1_200)
    with task_totals(spark, tmp_path / "log") as metrics:
        table.add(pages)
    assert metrics["shuffled_bytes"] < 1_200 * 6_400 / 10
    table.add(pages)
    latest_df = table.pages_at(table.latest_fetches(table.read()))
    assert (
        len(latest_df.inputFiles()) == NUM_PARTITIONS and table.read().count() == 1_200
    )
    assert_same_rows(latest_df, pages)


def test_small_crawl_is_written_to_a_single_file(spark, table):
    table.add(create_pages_df(spark, 12))
    assert len(table.read().inputFiles()) == 1
