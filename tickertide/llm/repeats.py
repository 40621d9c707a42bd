"""Deduplicate rows without shuffling the text of rows that are already unique."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from tickertide.operators.lookup import Lookup
from tickertide.workspace import materialize_as_table


def deduplicate_rows(df: DataFrame, doc_id: Column, *key_cols: str) -> DataFrame:
    """Return one row per distinct combination of ``key_cols``, which must include the id.

    Only rows with a duplicate id are shuffled, unless there are too many such ids to broadcast.
    """
    id_counts_df = df.groupBy(doc_id.alias("repeated_id")).count()
    duplicate_ids_df = materialize_as_table(
        id_counts_df.filter(col("count") > 1).drop("count")
    )
    duplicate_lookup = Lookup.measured(duplicate_ids_df)
    if not duplicate_lookup.size_bytes:
        return df
    if not duplicate_lookup.is_small:
        return df.dropDuplicates(list(key_cols))
    join_condition = doc_id.eqNullSafe(col("repeated_id"))
    unique_df, duplicates_df = (
        df.join(duplicate_lookup.hinted(), join_condition, how)
        for how in ("anti", "semi")
    )
    return unique_df.unionByName(duplicates_df.dropDuplicates(list(key_cols)))
