from __future__ import annotations

from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, raise_error, when

from tests.support import assert_same_rows, create_df, july, stop_after
from tickertide import schemas
from tickertide.jobs.upkeep import list_expired_copies
from tickertide.schemas import LONG, STRING, SchemaError, build_schema
from tickertide.sources.stored import MentionTable, UpsertTable

ROWS = [("AMC", day, july(day), None, "NYSE") for day in (1, 2, 3)]


class PriceTable(UpsertTable):
    schema = build_schema(symbol=STRING, version=LONG, price=LONG)
    key = ("symbol",)
    precedence = ("version",)


@pytest.fixture
def table(spark, tmp_path):
    return MentionTable(spark, str(tmp_path / "mentions"))


@pytest.fixture
def rows(spark):
    return create_df(spark, schemas.DAILY_MENTIONS, ROWS)


def test_new_table_is_empty_and_appends_accumulate(table, rows):
    assert_same_rows(table.read(), [])
    table.append(rows)
    table.append(rows)
    assert_same_rows(table.read(), ROWS * 2)


def test_append_once_completes_partial_load_without_duplicates(table, rows):
    table.append(rows)
    table.append_once(rows.filter(col("mention_count") == 2), "load")
    for _ in range(2):
        table.append_once(rows, "load")
    assert_same_rows(table.read(), ROWS * 2)
    assert_same_rows(table.read_without("load"), ROWS)


def test_append_does_not_commit_temporary_files_from_killed_write(table, rows):
    table.append(rows.limit(0))
    orphaned_task_dir = (
        f"{table.current_path()}/_temporary/0/task_202107010000_0001_m_000000"
    )
    rows.write.partitionBy("run_date").parquet(orphaned_task_dir)
    table.append_once(rows, "load")
    assert_same_rows(table.read(), ROWS)


def test_failed_replace_preserves_existing_rows(table, rows):
    table.replace(rows)
    failing_col = when(col("mention_count") == 3, raise_error("disk full")).otherwise(
        "x"
    )
    with pytest.raises(PySparkException, match="disk full"):
        table.replace(table.read().withColumn("name", failing_col))
    assert_same_rows(table.read(), ROWS)
    table.replace(table.read().filter(col("mention_count") > 1))
    assert_same_rows(table.read(), ROWS[1:])


def test_uncommitted_table_version_is_ignored(table, rows, tmp_path):
    table.replace(rows)
    rows.limit(1).write.parquet(str(tmp_path / "mentions" / "v00002"))
    table.append(rows)
    assert_same_rows(table.read(), ROWS * 2)


def test_replace_days_overwrites_or_clears_only_target_partitions(spark, table, rows):
    table.replace(rows)
    first_partition = Path(table.current_path()) / "run_date=2021-07-01"
    files_before = set(first_partition.iterdir())
    new_row = ("GME", 9, july(2), "", None)
    table.replace_days(
        create_df(spark, schemas.DAILY_MENTIONS, [new_row]), [july(2), july(3), july(4)]
    )
    assert_same_rows(table.read(), [ROWS[0], new_row])
    assert set(first_partition.iterdir()) == files_before


def test_reading_by_day_lists_only_requested_partitions(spark, table, rows):
    null_date_row = ("GME", 9, None, "", None)
    table.replace(rows.union(create_df(spark, schemas.DAILY_MENTIONS, [null_date_row])))
    table.append_once(rows, "load")
    pruned_df = table.read_without("load", [july(2), july(9), None])
    assert_same_rows(pruned_df, [ROWS[1], null_date_row])
    assert len({Path(file).parent for file in pruned_df.inputFiles()}) == 2
    assert_same_rows(table.read_days([july(3)]), [ROWS[2]] * 2)
    assert table.read_days([july(9)]).inputFiles() == []


def test_interrupted_partition_overwrite_loses_no_data_and_recovers_on_next_write(
    spark, table, rows
):
    table.replace(rows)
    new_row = ("GME", 9, july(2), "", None)
    with stop_after(table, "_overwrite_folders"):
        table.replace_days(
            create_df(spark, schemas.DAILY_MENTIONS, [new_row]), [july(2), july(3)]
        )
    # Simulate an interrupted commit: the partition's old files are deleted, the new ones missing.
    spark.range(0).write.parquet(
        f"{table.current_path()}/run_date={july(2)}", "overwrite"
    )
    assert_same_rows(table.read(), [ROWS[0], new_row])
    assert_same_rows(table.read_days([july(2), july(3)]), [new_row])
    assert_same_rows(table.read_days([july(1)]), [ROWS[0]])
    assert table.expired_paths() == []
    table.append(rows)
    raw_df = spark.read.schema(table.schema).parquet(table.current_path())
    assert_same_rows(raw_df.select(*table.schema.names), [ROWS[0], new_row, *ROWS])
    assert table.expired_paths() == [f"{table.current_path()}/_saved_days/v00001"]


def test_only_superseded_versions_are_listed_as_expired(spark, table, rows, tmp_path):
    for _ in range(2):
        table.replace(rows)
    table.replace_days(rows, [july(1), july(2), july(3)])
    list_expired_copies(table, str(tmp_path / "expired"))
    assert_same_rows(
        spark.read.text(str(tmp_path / "expired")), [(f"{table.path}/v00001",)]
    )


def test_rejects_rows_outside_target_partitions_or_with_missing_columns(table, rows):
    with pytest.raises(ValueError, match="2021-07-03"):
        table.replace_days(rows, [july(1), july(2)])
    with pytest.raises(SchemaError, match="exchange is missing"):
        table.append(rows.drop("exchange"))
    assert_same_rows(table.read(), [])


def test_upserts_are_idempotent_and_order_independent(spark, tmp_path):
    prices = PriceTable(spark, str(tmp_path / "prices"))
    for batch in ([("A", 2, None)], [("A", 1, 10), ("B", 1, 5)], [("A", 2, None)]):
        prices.upsert(create_df(spark, PriceTable.schema, batch))
    assert_same_rows(prices.read(), [("A", 2, None), ("B", 1, 5)])
    prices.compact()
    assert_same_rows(
        spark.read.parquet(prices.current_path()), [("A", 2, None), ("B", 1, 5)]
    )
