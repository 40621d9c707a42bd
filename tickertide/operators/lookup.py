"""Joins between a large, skewed fact table and a smaller lookup table of unknown size."""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    bitwise_not,
    broadcast,
    call_function,
    coalesce,
    col,
    explode,
    lit,
    octet_length,
    pmod,
    sequence,
    shiftright,
    xxhash64,
)

_FIELD_BYTES = 16
_SIZE_UNITS = ("", "k", "m", "g", "t", "p")

# Salted join limits: the maximum replication factor, and the replicated bytes allowed per task.
_MAX_SALTS = 32
_COPIED_BYTES_PER_TASK = 4 << 20

_FILTER_BITS_PER_KEY = 4


def get_broadcast_threshold(spark: SparkSession) -> int:
    """The session's ``spark.sql.autoBroadcastJoinThreshold`` in bytes; negative if it is off."""
    setting = spark.conf.get("spark.sql.autoBroadcastJoinThreshold").strip().lower()
    number, unit = re.fullmatch(r"(-?\d+)([kmgtp]?)b?", setting).groups()
    return int(number) * 1024 ** _SIZE_UNITS.index(unit)


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the initial number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def _row_bytes(df: DataFrame) -> Column:
    row_bytes = lit(_FIELD_BYTES * len(df.columns)).cast("long")
    for name, dtype in df.dtypes:
        if dtype == "string":
            row_bytes += coalesce(octet_length(name), lit(0))
    return row_bytes


def measure_bytes(df: DataFrame) -> int:
    """Compute a flat table's uncompressed size from its data rather than from plan estimates."""
    return df.agg(F.sum(_row_bytes(df))).first()[0] or 0


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint if ``df`` fits the threshold. Use only for joins without key skew."""
    return Lookup.measured(df).hinted()


@dataclass(frozen=True)
class Lookup:
    """The smaller side of a join, together with a measured upper bound on its size.

    A table within the broadcast threshold is broadcast. A larger one is shuffled and replicated
    across as many salts as its size allows, which spreads a hot key over that many tasks. Both
    sides of that join read directly from a shuffle, so adaptive query execution can split any
    partitions that are still skewed.
    """

    rows: DataFrame
    size_bytes: int

    @classmethod
    def measured(cls, rows: DataFrame) -> Lookup:
        """Create a lookup by measuring ``rows`` once. Materialize expensive inputs first."""
        return cls(rows, measure_bytes(rows))

    @classmethod
    def counted(cls, rows: DataFrame, row_count: int) -> Lookup:
        """Create a lookup of numeric or date columns, sized from a known row count."""
        return cls(rows, row_count * len(rows.columns) * _FIELD_BYTES)

    @property
    def is_small(self) -> bool:
        """Whether the table fits within the broadcast threshold."""
        return self.size_bytes <= get_broadcast_threshold(self.rows.sparkSession)

    def hinted(self) -> DataFrame:
        """Return the rows with a broadcast hint if they fit. Use only for joins without key skew."""
        return broadcast(self.rows) if self.is_small else self.rows

    def with_rows(self, rows: DataFrame) -> Lookup:
        """Reuse the size measurement for a table that is known to be no larger."""
        return Lookup(rows, self.size_bytes)

    def renamed(self, *names: str) -> Lookup:
        """Return a copy of this lookup with its columns renamed."""
        return self.with_rows(self.rows.toDF(*names))

    def most_frequent(self, count_col: str) -> DataFrame:
        """Return the top rows by ``count_col`` that fit the threshold, with a broadcast hint.

        Counts that sum to n have under sqrt(2n) distinct values, so few totals reach the driver.
        """
        bytes_by_count = (
            self.rows.dropna(subset=count_col)
            .groupBy(count_col)
            .agg(F.sum(_row_bytes(self.rows)))
        )
        remaining_bytes = get_broadcast_threshold(self.rows.sparkSession)
        min_count = None
        for count, size_bytes in sorted(bytes_by_count.collect(), reverse=True):
            if (remaining_bytes := remaining_bytes - size_bytes) < 0:
                break
            min_count = count
        return broadcast(self.rows.filter(col(count_col) >= lit(min_count)))

    def screen(self, facts: DataFrame, key: str) -> DataFrame:
        """Filter out most unmatched ``facts`` ahead of a shuffle, with no false negatives.

        Uses a Bloom filter sized to fit within the broadcast threshold.
        """
        if not (bloom := self._bloom_filter(key)):
            return facts
        return facts.join(*bloom).drop("_slot", "_bits")

    def candidates(self, facts: DataFrame, key: str) -> DataFrame:
        """Return the matching ``facts`` without shuffling them. May include false positives."""
        return (
            facts.join(self.hinted(), key, "semi")
            if self.is_small
            else self.screen(facts, key)
        )

    def unmatched(self, facts: DataFrame, key: str) -> DataFrame:
        """Return exactly the ``facts`` with no matching key. Use only for joins without key skew.

        Above the broadcast threshold, ``facts`` is scanned twice and only the rows that pass the
        Bloom filter are shuffled.
        """
        if self.is_small or not (bloom := self._bloom_filter(key)):
            return facts.join(self.hinted(), key, "anti")
        false_positives = facts.join(*bloom, "semi").join(self.rows, key, "anti")
        return false_positives.unionByName(facts.join(*bloom, "anti"))

    def _bloom_filter(self, key: str) -> tuple[DataFrame, Column] | None:
        """Build the Bloom filter's 64-bit words and the join condition that tests membership."""
        num_slots = get_broadcast_threshold(self.rows.sparkSession) // (
            2 * _FIELD_BYTES
        )
        if num_slots < 1:
            return None
        slot = pmod(xxhash64(key), lit(num_slots))
        one = lit(1).cast("long")
        shifted_hashes = (
            shiftright(F.hash(key), 6 * n) for n in range(_FILTER_BITS_PER_KEY)
        )
        bits = (
            call_function("shiftleft", one, h.bitwiseAND(63)) for h in shifted_hashes
        )
        mask = reduce(lambda acc, bit: acc.bitwiseOR(bit), bits)
        words = self.rows.groupBy(slot.alias("_slot")).agg(bit_or(mask).alias("_bits"))
        may_match = (slot == col("_slot")) & (
            bitwise_not("_bits").bitwiseAND(mask) == 0
        )
        return broadcast(words), may_match

    def join_to(
        self, facts: DataFrame, on: str | Sequence[str], how: str = "inner"
    ) -> DataFrame:
        """Join ``facts`` to this table. Supports inner, left, left semi and left anti joins."""
        join_keys = [on] if isinstance(on, str) else list(on)
        if self.is_small:
            return facts.join(broadcast(self.rows), join_keys, how)
        replication_budget = (
            get_shuffle_partitions(facts.sparkSession) * _COPIED_BYTES_PER_TASK
        )
        num_salts = min(
            max(2, replication_budget // max(self.size_bytes, 1)), _MAX_SALTS
        )
        # The salt is deterministic, so a retried task sends each row to the same partition.
        salted = facts.withColumn("_salt", pmod(F.hash(*facts.columns), lit(num_salts)))
        replicated = self.rows.withColumn(
            "_salt", explode(sequence(lit(0), lit(num_salts - 1)))
        )
        return salted.join(replicated.hint("merge"), [*join_keys, "_salt"], how).drop(
            "_salt"
        )
