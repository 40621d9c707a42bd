"""Row numbering, ranking and selection without sorting a whole table or group in a single task."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    get,
    lit,
    monotonically_increasing_id,
    pmod,
    spark_partition_id,
    struct,
    xxhash64,
)

from tickertide.operators.lookup import Lookup
from tickertide.workspace import materialize

# monotonically_increasing_id stores the row index within a partition in its lower 33 bits.
_IDS_PER_PARTITION = 1 << 33
_SAMPLE_HASH_RANGE = 1 << 52


def with_global_row_number(df: DataFrame, order_by: Sequence[Column]) -> DataFrame:
    """Add ``place``, a 1-based global row number in the total order given by ``order_by``.

    Each range partition is numbered independently, then offset by the sizes of the preceding
    partitions. Only those sizes are collected to the driver, one per partition.
    """
    indexed = materialize(
        df.orderBy(*order_by).withColumns(
            {
                "_range": spark_partition_id(),
                "_index": monotonically_increasing_id() % _IDS_PER_PARTITION,
            }
        )
    )
    partition_sizes = dict(indexed.groupBy("_range").count().collect())
    offsets = accumulate(
        (partition_sizes.get(n, 0) for n in range(max(partition_sizes, default=0))),
        initial=1,
    )
    row_number = get(lit(list(offsets)), col("_range")) + col("_index")
    return indexed.select(*df.columns, row_number.alias("place"))


def top_n(df: DataFrame, order_by: Sequence[Column], n: int) -> DataFrame:
    """Return the top ``n`` rows, numbered by ``place``. Each task emits only its local top ``n``."""
    row_number = F.row_number().over(Window.orderBy(*order_by))
    return df.orderBy(*order_by).limit(n).withColumn("place", row_number)


def bounded_sample(df: DataFrame, key: str, limit: int) -> DataFrame:
    """Return a deterministic sample of at most ``limit`` rows, selected by the hash of ``key``.

    Rows are pre-filtered during the scan, so only about twice the limit is ever sorted.
    """
    if (row_count := df.count()) <= limit:
        return df
    key_hash = pmod(xxhash64(key), lit(_SAMPLE_HASH_RANGE))
    candidates = df.filter(
        key_hash < (2 * limit + 100) / row_count * _SAMPLE_HASH_RANGE
    )
    return candidates.orderBy(key_hash, key).limit(limit)


def top_n_per_group(
    df: DataFrame, group_col: str, order_by: Sequence[Column], n: int
) -> DataFrame:
    """Return the top ``n`` rows of each group, numbered by ``place``.

    Spark also applies the limit on the map side, so large groups are truncated before the shuffle.
    """
    row_number = F.row_number().over(Window.partitionBy(group_col).orderBy(*order_by))
    return df.withColumn("place", row_number).filter(col("place") <= n)


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the row with the greatest ``order_by`` values for each key.

    Partial aggregation reduces each key's versions to one per task before the shuffle.
    """
    other_cols = [name for name in df.columns if name not in (*keys, *order_by)]
    latest = df.groupBy(*keys).agg(
        F.max(struct(*order_by, *other_cols)).alias("_latest")
    )
    return latest.select(*keys, "_latest.*").select(*df.columns)


def with_group_rank(df: DataFrame, group_col: str, count_col: str) -> DataFrame:
    """Add ``place``, the rank within each group by descending ``count_col``, as in SQL ``RANK``.

    Only distinct counts are sorted. Counts that sum to n have fewer than sqrt(2n) distinct values.
    """
    df = materialize(df)
    preceding_window = (
        Window.partitionBy(group_col)
        .orderBy(desc(count_col))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    ranks = (
        df.groupBy(group_col, count_col)
        .agg(count("*").alias("_tied"))
        .select(
            group_col,
            count_col,
            coalesce(F.sum("_tied").over(preceding_window) + 1, lit(1)).alias("place"),
        )
    )
    return Lookup.measured(ranks).join_to(df, [group_col, count_col])
