"""Helpers for building small test corpora. All texts are synthetic."""

from __future__ import annotations

from collections.abc import Iterable
from random import Random

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import create_df

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

# Column names that the operators use internally, added to test inputs to expose name collisions.
CONFLICTING_COLUMNS = """anchor bucket content count digest features found id ids kept key kind names place
    range rank root row row_id salt score shard size slot spans taken target vector
    version fingerprint component_id mask n n_words weight weights form length""".split()


def random_text(seed: int, num_words: int) -> str:
    rng = Random(seed)
    return " ".join(f"w{rng.randrange(50_000)}" for _ in range(num_words))


def replace_words(text: str, *positions: int) -> str:
    words = text.split()
    for position in positions:
        words[position] = f"edit{position}"
    return " ".join(words)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: lit(name) for name in CONFLICTING_COLUMNS if name not in df.columns}
    )


def create_documents_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame from ``(doc_id, text[, lang[, source]])`` rows and add conflicting columns."""
    padded_rows = [
        (*row, *("en", "web")[len(row) - 2 :], len(row[1] or "")) for row in rows
    ]
    return with_conflicting_columns(create_df(spark, DOCUMENTS_SCHEMA, padded_rows))


def run_documents_sql(data_dir: str, query: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in ("documents", "benchmark"):
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return pa.table(connection.sql(query))


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
