"""Read filters that are pushed down to a source before it lists files or opens a connection.

A DataFrame filter is applied too late for that: by then Spark has listed all partition directories,
and a database read has been partitioned across its connections.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col


@dataclass(frozen=True)
class Selection:
    """A filter on an inclusive date range and a symbol. Fields set to None are ignored."""

    first_day: date | None = None
    last_day: date | None = None
    symbol: str | None = None

    def overlaps(self, period: str) -> bool:
        """Return whether the date range overlaps an ISO year, month or day, such as ``2021-07``."""
        start = self.first_day or date.min
        end = self.last_day or date.max
        return (
            start.isoformat()[: len(period)] <= period <= end.isoformat()[: len(period)]
        )

    def of(
        self, df: DataFrame, day_column: str | None, symbol_column: str | None
    ) -> DataFrame:
        """Apply the filter to ``df``. Raises ``ValueError`` if a required filter column is None."""
        filters = [
            (day_column, self.first_day or self.last_day),
            (symbol_column, self.symbol),
        ]
        if any(column is None and value is not None for column, value in filters):
            raise ValueError(f"this table cannot be read by {self}")
        if self.first_day:
            df = df.filter(col(day_column) >= self.first_day)
        if self.last_day:
            df = df.filter(col(day_column) <= self.last_day)
        return (
            df if self.symbol is None else df.filter(col(symbol_column) == self.symbol)
        )


SELECT_ALL = Selection()

# An empty date range, for callers that need only a table's schema.
SELECT_NONE = Selection(date(1970, 1, 2), date(1970, 1, 1))
