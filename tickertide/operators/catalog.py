"""Operations on the broker's asset catalog. A listing is a distinct symbol, name and exchange."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, struct

from tickertide.operators.lookup import Lookup

LISTING_COLUMNS = ("symbol", "name", "exchange")

_SYMBOL_DAY_KEYS = ["symbol", "run_date"]


def listed_symbols(assets: DataFrame) -> DataFrame:
    """Return the distinct symbols, regardless of status."""
    return assets.select("symbol").distinct()


def get_distinct_listings(assets: DataFrame) -> DataFrame:
    """Return the distinct listings, regardless of status."""
    return assets.select(*LISTING_COLUMNS).distinct()


def with_listings(counts: DataFrame, assets: DataFrame) -> DataFrame:
    """Add name and exchange to aggregated counts. Each listing gets its symbol's full count."""
    return counts.join(get_distinct_listings(assets), "symbol", "left")


def listing_report(assets: DataFrame) -> DataFrame:
    """Return each listing with its record count and the number of listings for its symbol."""
    record_counts = assets.groupBy(*LISTING_COLUMNS).agg(
        count("*").alias("record_count")
    )
    listing_counts = record_counts.groupBy("symbol").agg(
        count("*").alias("symbol_listings")
    )
    return Lookup.measured(listing_counts).join_to(record_counts, "symbol")


def catalog_drift(daily_mentions: DataFrame, assets: DataFrame) -> DataFrame:
    """Find stored listings missing from the catalog and label them ``delisted`` or ``changed``."""
    stored = daily_mentions.groupBy(*LISTING_COLUMNS).agg(
        F.min("run_date").alias("first_date"),
        F.max("run_date").alias("last_date"),
        F.sum("mention_count").alias("submission_count"),
    )
    current = get_distinct_listings(assets)
    unmatched = stored.join(
        current,
        [stored[c].eqNullSafe(current[c]) for c in LISTING_COLUMNS],
        "left_anti",
    )
    still_listed = listed_symbols(assets).withColumn("drift", lit("changed"))
    return (
        unmatched.join(still_listed, "symbol", "left")
        .fillna({"drift": "delisted"})
        .select(
            *LISTING_COLUMNS, "drift", "first_date", "last_date", "submission_count"
        )
    )


def find_stale_counts(daily_mentions: DataFrame, current: DataFrame) -> DataFrame:
    """Find the symbol-day pairs whose stored listings differ from the ``current`` listings.

    Takes the maximum ``mention_count`` to avoid double-counting reruns and multiple listings. Sets
    are compared by their sizes and intersection size, so no set is collected into a single row.
    """
    listing = struct(*LISTING_COLUMNS).alias("listing")
    max_count = F.max("mention_count").alias("mention_count")
    catalog = Lookup.measured(current)
    known_listings = catalog.with_rows(
        current.select(listing, lit(True).alias("is_known"))
    )
    listing_counts = catalog.with_rows(
        current.groupBy("symbol").agg(count("*").alias("listed"))
    )
    stored = (
        known_listings.join_to(
            daily_mentions.groupBy(listing, "run_date").agg(max_count),
            "listing",
            "left",
        )
        .groupBy("listing.symbol", "run_date")
        .agg(max_count, count("*").alias("held"), count("is_known").alias("shared"))
    )
    is_stale = (col("shared") != col("held")) | (col("shared") != col("listed"))
    return (
        listing_counts.join_to(stored, "symbol")
        .filter(is_stale)
        .select(*_SYMBOL_DAY_KEYS, "mention_count")
    )


def relabel_stale_counts(
    daily_mentions: DataFrame, stale: DataFrame, current: DataFrame
) -> DataFrame:
    """Replace the rows identified by ``find_stale_counts`` with one row per current listing."""
    unchanged = daily_mentions.join(
        stale.select(*_SYMBOL_DAY_KEYS), _SYMBOL_DAY_KEYS, "left_anti"
    )
    return unchanged.unionByName(with_listings(stale, current))


def relabel_with_origin(
    daily_mentions: DataFrame, stale: DataFrame, current: DataFrame
) -> DataFrame:
    """Add ``origin`` (``relabelled``, ``kept`` or ``delisted``) to ``relabel_stale_counts`` rows."""
    replaced = stale.select(*_SYMBOL_DAY_KEYS, lit("relabelled").alias("replaced"))
    listed = listed_symbols(current).withColumn("listed", lit("kept"))
    flagged = daily_mentions.join(replaced, _SYMBOL_DAY_KEYS, "left").join(
        listed, "symbol", "left"
    )
    origin = coalesce("replaced", "listed", lit("delisted")).alias("origin")
    return flagged.select(*daily_mentions.columns, origin)
