"""Point-in-time post history: validity intervals for post versions and the resulting counts.

Posts can arrive late, be edited or be deleted, so a day's counts keep changing after the day ends.
With a validity interval on every version, a point-in-time snapshot is a filter, and the count
history of all days is a single running sum.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lead, lit, stack, struct, when

from tickertide.functions.dates import utc_day
from tickertide.operators.feed import TEXT_FIELDS
from tickertide.operators.mentions import SymbolMatcher


def with_known_from(versions: DataFrame) -> DataFrame:
    """Add ``known_from``, the version's arrival time, to feed or archive versions."""
    return versions.withColumn("known_from", col("retrieved_at"))


def with_validity_intervals(versions: DataFrame) -> DataFrame:
    """Add ``known_until``: the next version's landing time, or null for the latest version.

    Expects the output of ``with_known_from``. Of the lines that land together, only the last is
    kept. They are aggregated before the shuffle, so a post's window has one row per landing time
    regardless of duplicates in the feed. A copy that the archive delivers after the feed gets an
    interval that ends before it starts and is never valid. ``retrieved_at`` is set to the post's
    first arrival time. The result can be passed in again together with new versions.
    """
    last_line = F.max(struct("line_id", "created_at", *TEXT_FIELDS)).alias("last_line")
    min_timestamps = (
        F.min(name).alias(name) for name in ("retrieved_at", "known_from")
    )
    deduplicated = versions.groupBy("post_id", "landed_at").agg(
        last_line, *min_timestamps
    )
    post_window = Window.partitionBy("post_id")
    return deduplicated.select(
        *("post_id", "last_line.*", "landed_at", "known_from"),
        lead("landed_at").over(post_window.orderBy("landed_at")).alias("known_until"),
        F.min("retrieved_at").over(post_window).alias("retrieved_at"),
    )


def is_valid_until(as_of: datetime) -> Column:
    """Return whether a version had not been superseded before ``as_of``."""
    return col("known_until").isNull() | (col("known_until") >= as_of)


def get_versions_as_of(intervals: DataFrame, as_of: datetime | None) -> DataFrame:
    """Return the version of each post valid just before ``as_of``, or the latest if it is None."""
    if as_of is None:
        return intervals.filter(col("known_until").isNull())
    return intervals.filter((col("known_from") < as_of) & is_valid_until(as_of))


def get_intervals_as_of(intervals: DataFrame, as_of: datetime) -> DataFrame:
    """Return the intervals known just before ``as_of``, reopening any that have closed since."""
    known_until = when(~is_valid_until(as_of), col("known_until"))
    return intervals.filter(col("known_from") < as_of).withColumn(
        "known_until", known_until
    )


def build_mention_count_history(
    intervals: DataFrame, matcher: SymbolMatcher
) -> DataFrame:
    """Build the end-of-day (UTC) history of mention counts per ``symbol`` and ``run_date``.

    Returns one row per ``known_on`` date on which the count changed, with the new ``mention_count``
    (possibly 0) and the delta in ``revision``. Each title is processed once: its mentions are added
    on the start date of its validity interval and subtracted on the end date.
    """
    date_cols = {
        "run_date": "created_at",
        "added_on": "known_from",
        "taken_back_on": "known_until",
    }
    start_date = col("added_on")
    end_date = col("taken_back_on")
    dated = intervals.withColumns(
        {name: utc_day(col(ts_col)) for name, ts_col in date_cols.items()}
    )
    counts = matcher.count(
        dated.filter(end_date.isNull() | (start_date < end_date)), *date_cols
    )
    mention_count = col("mention_count")
    deltas = stack(lit(2), start_date, mention_count, end_date, -mention_count)
    revisions = (
        counts.select("symbol", "run_date", deltas.alias("known_on", "move"))
        .dropna(subset="known_on")
        .groupBy("symbol", "run_date", "known_on")
        .agg(F.sum("move").alias("revision"))
        .filter(col("revision") != 0)
    )
    total = F.sum("revision").over(
        Window.partitionBy("symbol", "run_date").orderBy("known_on")
    )
    return revisions.select(
        *revisions.columns[:-1], total.alias("mention_count"), "revision"
    )
