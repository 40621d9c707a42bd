"""Helpers for applying Python functions to Arrow batches of bounded byte size."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import islice, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tickertide.llm.words import sanitise_text
from tickertide.workspace import ARROW_BATCH_BYTES, limit_arrow_batch_size

_OUTPUT_BATCH_ROWS = 256


def split_by_bytes(texts: pa.Array) -> Iterator[pa.Array]:
    """Split texts into consecutive chunks exceeding ``ARROW_BATCH_BYTES`` by at most the last text."""
    sizes = pc.binary_length(texts).to_numpy().astype(np.int64)
    chunk_ids = (np.cumsum(sizes) - sizes) // ARROW_BATCH_BYTES
    starts = np.flatnonzero(np.diff(chunk_ids, prepend=-1))
    return (texts[start:end] for start, end in pairwise([*starts, len(texts)]))


def apply_text_udf(
    spark: SparkSession,
    func: Callable[[pa.Array], pa.Array],
    return_type: str,
    column: str = "text",
) -> Column:
    """Apply ``func`` to whole texts as an Arrow UDF, treating nulls as empty strings."""

    def apply_in_chunks(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield from map(func, split_by_bytes(texts))

    limit_arrow_batch_size(spark)
    return arrow_udf(apply_in_chunks, return_type)(sanitise_text(column))


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterator[list]],
    schema: str,
) -> DataFrame:
    """Apply a generator to each partition's batches. It must yield columns matching ``schema``."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for columns in func(batches):
            yield pa.record_batch(
                list(map(pa.array, columns, arrow_schema.types)), schema=arrow_schema
            )

    limit_arrow_batch_size(df.sparkSession)
    return df.mapInArrow(process_partition, schema)


def map_rows(
    df: DataFrame, func: Callable[[Iterator[tuple]], Iterator[tuple]], schema: str
) -> DataFrame:
    """Apply a generator to each partition's rows. It must yield tuples matching ``schema``."""

    def process_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        batch_columns = (
            [column.to_pylist() for column in batch.columns] for batch in batches
        )
        results = func(
            row for columns in batch_columns for row in zip(*columns, strict=True)
        )
        while chunk := list(islice(results, _OUTPUT_BATCH_ROWS)):
            yield list(zip(*chunk, strict=True))

    return map_batches(df, process_partition, schema)


def map_characters(texts: list[str], func: Callable[[str], int]) -> np.ndarray:
    """Map every character in ``texts`` through ``func``, calling it once per distinct character."""
    code_points = np.frombuffer("".join(texts).encode("utf-32-le"), np.uint32)
    distinct_codes = np.flatnonzero(np.bincount(code_points))
    lookup_table = np.zeros(distinct_codes.max(initial=0) + 1, np.uint32)
    lookup_table[distinct_codes] = [func(chr(code)) for code in distinct_codes]
    return lookup_table.take(code_points)
