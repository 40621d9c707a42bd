"""Salted joins for attaching group aggregates to their rows when the join key is skewed.

Each aggregate carries a bitmask of the salts present in its group and is replicated only for those
salts. A single-row group needs one copy, while a hot key is spread across all salts. Adaptive query
execution splits any partitions that are still too large.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_get, bit_or, explode, expr, lit, pmod, sequence

NUM_SALTS = 64


def with_salt(df: DataFrame, *hash_cols: str) -> DataFrame:
    """Add a deterministic ``salt`` column, so a retried task partitions rows the same way."""
    return df.withColumn("salt", pmod(F.hash(*hash_cols), lit(NUM_SALTS)))


def salt_bitmask_agg() -> Column:
    """Return the ``salts`` aggregate, a bitmask of the salt values present in a group."""
    return bit_or(expr("shiftleft(1L, salt)")).alias("salts")


def salted_join(
    df: DataFrame, aggregates: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join rows with a ``salt`` column to their group aggregates with a ``salts`` bitmask."""
    salt = explode(sequence(lit(0), lit(NUM_SALTS - 1)))
    replicated = aggregates.withColumn("salt", salt).filter(
        bit_get("salts", "salt") == 1
    )
    return df.join(replicated, [*keys, "salt"], how).drop("salt", "salts")
