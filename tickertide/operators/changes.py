"""Comparison of a stored table's metrics before and after a load."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

METRIC_KEYS = ("symbol", "stored_date")

# Floating-point tolerance, since means can vary with summation order.
TOLERANCE = 1e-12


def diff_metrics(old: DataFrame, new: DataFrame) -> DataFrame:
    """Find added, changed and removed metrics. Both inputs have symbol, date and value columns.

    Returns ``symbol``, ``stored_date``, ``old_value`` and ``new_value``; missing values are null.
    """

    def normalise_schema(df: DataFrame, value_col: str) -> DataFrame:
        return df.toDF(*METRIC_KEYS, value_col).withColumn(
            value_col, col(value_col).cast("double")
        )

    joined = normalise_schema(old, "old_value").join(
        normalise_schema(new, "new_value"), list(METRIC_KEYS), "full"
    )
    is_unchanged = F.abs(col("old_value") - col("new_value")) < TOLERANCE
    return joined.filter(~is_unchanged.eqNullSafe(True))
