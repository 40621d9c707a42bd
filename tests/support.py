"""Shared test helpers for building small tables and comparing results."""

from __future__ import annotations

import json
import math
import os
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from datetime import UTC, date, datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tickertide import schemas
from tickertide.operators.feed import TEXT_FIELDS
from tickertide.operators.posts import DEFAULT_COMMUNITY
from tickertide.sources.tables import InputTables

# All symbols, names, titles, pages and word lists in the tests are synthetic.
SYMBOLS = ("GME", "AMC", "TSLA", "BB", "F", "GM", "ALL", "BRK.B")
DEFAULT_ROWS = {
    "assets": [
        (n, s, f"{s} Inc", "NYSE", "active", True) for n, s in enumerate(SYMBOLS)
    ],
    "common_words": [("yolo",)],
    "stop_words": [(word,) for word in "i a and the to all t".split()],
    "lexicon": [(1, "good", 2.0), (2, "bad", -2.0)],
    "modifier_words": [
        ("very", "booster"),
        ("slightly", "dampener"),
        ("not", "negator"),
    ],
}


class SimulatedCrash(Exception):
    """Raised to simulate a process being killed mid-run."""


@contextmanager
def stop_after(owner: object, method: str):
    """Inject a crash right after the first call to ``method``, and assert that the block fails."""
    original = getattr(owner, method)

    def call_then_crash(*args, **kwargs):
        original(*args, **kwargs)
        raise SimulatedCrash("stopped by the test")

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(owner, method, call_then_crash)
        with pytest.raises(
            (SimulatedCrash, StreamingQueryException), match="stopped by the test"
        ):
            yield


@contextmanager
def session_setting(spark: SparkSession, name: str, value: str):
    previous_value = spark.conf.get(name, None)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        if previous_value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, previous_value)


def list_data_files(table, folder: str) -> set[Path]:
    """Return the files in one partition of a stored table, asserting that it is not empty."""
    files = set(Path(table.current_path(), f"{table.folders_by}={folder}").iterdir())
    assert files
    return files


def corrupt_folder(table, folder: str) -> None:
    """Corrupt every file in a partition so that any job that reads it fails."""
    for path in list_data_files(table, folder):
        path.write_bytes(b"damaged by the test")


def corrupt_landed_file(path: Path) -> None:
    """Corrupt a landed file, preserving its size and timestamps so only a read can detect it."""
    original_stat = path.stat()
    path.write_bytes(b"?" * original_stat.st_size)
    os.utime(path, ns=(original_stat.st_atime_ns, original_stat.st_mtime_ns))


def count_scanned_rows(df: DataFrame) -> int:
    """Execute ``df`` and return the number of rows its scan read. The plan must not shuffle."""
    df.collect()
    scan = df._jdf.queryExecution().executedPlan().collectLeaves().head()
    return scan.metrics().apply("numOutputRows").value()


def at(text: str) -> datetime:
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


def july(day: int) -> date:
    return date(2021, 7, day)


def make_post(
    post_id, created, title, author="ann", community=DEFAULT_COMMUNITY, delay=0
) -> tuple:
    """Build a ``submissions`` row retrieved ``delay`` seconds after it was created."""
    created_at = at(created) if isinstance(created, str) else created
    retrieved_at = created_at + timedelta(seconds=delay)
    return (post_id, created_at, community, title, author, None, retrieved_at)


def make_feed_line(line_id, landed_at, row) -> tuple:
    """Build a ``post_feed`` row with the given ``submissions`` row as its JSON payload."""
    post_id, created_at, *text_values, _ = row
    fields = dict(zip(TEXT_FIELDS, text_values, strict=True))
    payload = json.dumps(
        {"id": post_id, "created_utc": int(created_at.timestamp()), **fields}
    )
    return (line_id, "posts.jsonl", at(landed_at), payload)


def page(page_id, key, fetched_at, *news: tuple[str, str], status=200) -> tuple:
    """Build a ``quote_pages`` row whose news table holds the given (timestamp, headline) pairs."""
    rows_html = "".join(
        f"<tr><td>{timestamp}</td><td><a>{headline}</a></td></tr>"
        for timestamp, headline in news
    )
    return (
        page_id,
        key,
        at(fetched_at),
        status,
        f'<table id="news-table">{rows_html}</table>',
    )


def create_arrow_table(schema: StructType, rows: Iterable[tuple]) -> pa.Table:
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def create_df(
    spark: SparkSession, schema: StructType | str, rows: Iterable[tuple]
) -> DataFrame:
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(create_arrow_table(schema, rows), schema)


def make_inputs(
    spark: SparkSession, folder: Path, **tables: Iterable[tuple]
) -> InputTables:
    """Write all input tables as Parquet. Omitted tables use ``DEFAULT_ROWS`` or are left empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for name, schema in schemas.INPUT_TABLES.items():
        rows = tables.get(name, DEFAULT_ROWS.get(name, []))
        pq.write_table(create_arrow_table(schema, rows), folder / f"{name}.parquet")
    return InputTables(spark, str(folder))


def read_rows(folder: str, table_name: str) -> list[tuple]:
    return collect_rows(pq.read_table(f"{folder}/{table_name}.parquet"))


def collect_rows(result: DataFrame | pa.Table | Iterable[tuple]) -> list[tuple]:
    """Collect a result as tuples, with timestamps in UTC regardless of the local time zone."""
    if isinstance(result, DataFrame):
        result = result.toArrow()
    if isinstance(result, pa.Table):
        return list(
            zip(*(column.to_pylist() for column in result.columns), strict=True)
        )
    return [tuple(row) for row in result]


def run_queries_concurrently(
    spark: SparkSession, folder: str, queries: Iterable[Callable]
) -> dict:
    """Run the queries and map each one to a completed future holding its Arrow result.

    Small queries spend most of their time waiting, so a thread pool lets them overlap.
    """
    with ThreadPoolExecutor(6) as pool:
        return {q: pool.submit(lambda q=q: q(spark, folder).toArrow()) for q in queries}


def run_sql(folder: str, text: str) -> pa.Table:
    """Run a SQL query in DuckDB against the input tables in ``folder``."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for name in schemas.INPUT_TABLES:
            connection.read_parquet(f"{folder}/{name}.parquet").create_view(name)
        return pa.table(connection.sql(text))


def _sort_key(row: tuple) -> tuple:
    non_float_keys = [
        str(value) + type(value).__name__
        for value in row
        if not isinstance(value, float)
    ]
    return non_float_keys, [value for value in row if isinstance(value, float)]


def assert_same_rows(actual, expected, tolerance: float = 1e-12) -> None:
    """Assert that both results have the same rows, including duplicates, in any order.

    Floating-point values are compared with an absolute ``tolerance``.
    """
    actual, expected = (
        sorted(collect_rows(rows), key=_sort_key) for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected, strict=False):
        rows_match = all(
            (
                math.isclose(a, b, rel_tol=0, abs_tol=tolerance)
                if isinstance(a, float) and isinstance(b, float)
                else a == b
            )
            for a, b in zip(actual_row, expected_row, strict=True)
        )
        assert rows_match, f"got {actual_row}, expected {expected_row}"
    assert len(actual) == len(
        expected
    ), f"got {len(actual)} rows, expected {len(expected)}"


def assert_matches_sql(result: DataFrame | pa.Table, folder: str, text: str) -> None:
    expected = run_sql(folder, text)
    actual = result.toArrow() if isinstance(result, DataFrame) else result
    assert actual.column_names == expected.column_names
    assert [dtype.id for dtype in actual.schema.types] == [
        dtype.id for dtype in expected.schema.types
    ]
    assert_same_rows(actual, expected)
