"""Persistent table of crawled pages, with a pointer to each ticker's latest page."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, input_file_name, struct, substring_index

from tickertide import schemas
from tickertide.functions.dates import utc_day
from tickertide.functions.news import is_success, extract_page_ticker
from tickertide.operators.lookup import Lookup, broadcast_if_small
from tickertide.schemas import (
    DATE,
    LONG,
    STRING,
    TIMESTAMP,
    extend_schema,
    build_schema,
)
from tickertide.sources.manifest import FileManifest
from tickertide.sources.selection import Selection
from tickertide.sources.stored import StoredTable
from tickertide.workspace import materialize

FETCH_COLUMNS = ("ticker", "fetched_at", "page_id")
FETCH_SCHEMA = build_schema(ticker=STRING, fetched_at=TIMESTAMP, page_id=LONG)


class _FetchPointerTable(StoredTable):
    """Per-ticker index of the latest successful fetch, its file, and the first success time."""

    schema = extend_schema(FETCH_SCHEMA, file=STRING, first_fetched_at=TIMESTAMP)


class InvalidFileTable(StoredTable):
    """Quarantine table for page files whose names cannot be parsed."""

    schema = build_schema(path=STRING, length=LONG)
    key = ("path",)


def _build_fetch_pointers(pages_df: DataFrame) -> DataFrame:
    relative_path = substring_index(input_file_name(), "/", -2).alias("file")
    successful_df = pages_df.filter(is_success(col("status")))
    return successful_df.select(
        *FETCH_COLUMNS, relative_path, col("fetched_at").alias("first_fetched_at")
    )


def _get_latest_pointers(pointers_df: DataFrame) -> DataFrame:
    latest_fetch = F.max(struct("fetched_at", "page_id", "file")).alias("latest")
    first_fetched_at = F.min("first_fetched_at").alias("first_fetched_at")
    per_ticker_df = pointers_df.groupBy("ticker").agg(latest_fetch, first_fetched_at)
    return per_ticker_df.select("ticker", "latest.*", "first_fetched_at")


class PageTable(StoredTable):
    """All quote page fetches, partitioned by fetch date. Use ``add`` to insert rows.

    A pointer table tracks the file containing each ticker's latest successful fetch. The daily run
    therefore reads one crawl, plus one file per ticker that is no longer crawled, however old.

    Large crawls are written without a shuffle. HTML compresses so well that a shuffle would
    coalesce it into a few files, limiting parallelism when it is parsed.
    """

    schema = extend_schema(schemas.QUOTE_PAGES, ticker=STRING, fetch_date=DATE)
    key = FETCH_COLUMNS
    folders_by = day_column = "fetch_date"
    file_rows = 200

    def __init__(self, spark: SparkSession, path: str) -> None:
        super().__init__(spark, path)
        self.manifest = FileManifest(spark, f"{path}/_manifest")
        self.strays = InvalidFileTable(spark, f"{path}/_strays")

    def add(self, pages_df: DataFrame) -> None:
        """Idempotently append ``quote_pages`` rows, deduplicated by ticker, fetch time and page ID.

        The check for existing rows reads no HTML and scans only the input's date partitions.
        """
        ticker = extract_page_ticker(col("page_key"))
        fetch_date = utc_day(col("fetched_at"))
        pages_df = pages_df.withColumns({"ticker": ticker, "fetch_date": fetch_date})
        days, fills_files = self._layout(pages_df)
        if not days:
            return
        key_counts_df = materialize(pages_df.groupBy(*FETCH_COLUMNS).count())
        pointer_table = self._pointers()
        existing_keys_df = key_counts_df.select(*FETCH_COLUMNS).join(
            self.read_days(days), list(FETCH_COLUMNS), "semi"
        )
        existing_lookup = Lookup.measured(materialize(existing_keys_df))
        new_df = pages_df.join(existing_lookup.hinted(), list(FETCH_COLUMNS), "anti")
        if key_counts_df.filter(col("count") > 1).isEmpty():
            self.append(new_df, fills_files and existing_lookup.is_small)
        else:
            self.append(new_df.dropDuplicates(list(FETCH_COLUMNS)))
        pointer_table.replace(
            _get_latest_pointers(
                pointer_table.read().unionByName(
                    _build_fetch_pointers(self.read_days(days))
                )
            )
        )

    def latest_fetches(
        self, tickers_df: DataFrame, cutoff: datetime | None = None
    ) -> DataFrame:
        """Return pointers to each ticker's latest successful fetch, before ``cutoff`` if given."""
        pointers_df = (
            self._pointers().read().join(tickers_df.select("ticker"), "ticker", "semi")
        )
        pointers_df = materialize(pointers_df)
        return self._as_of(pointers_df, cutoff) if cutoff else pointers_df

    def pages_at(self, pointers_df: DataFrame) -> DataFrame:
        """Read the pages referenced by the pointers without listing or opening other files."""
        version_path = self._writable_copy()
        paths = (
            f"{version_path}/{file}"
            for file in self.distinct_values(pointers_df, col("file"))
        )
        fetch_keys_df = broadcast_if_small(pointers_df.select(*FETCH_COLUMNS))
        pages_df = self._read_files(*paths, basePath=version_path).join(
            fetch_keys_df, list(FETCH_COLUMNS), "semi"
        )
        return pages_df.select(*schemas.QUOTE_PAGES.names)

    def _as_of(self, pointers_df: DataFrame, cutoff: datetime) -> DataFrame:
        """Resolve pointers to each ticker's latest successful fetch before ``cutoff``.

        For tickers fetched since then, scan date partitions backwards in windows that double in
        size, without reading any HTML.
        """
        is_since_cutoff = col("fetched_at") >= cutoff
        resolved_df = pointers_df.filter(~is_since_cutoff)
        pending_df = pointers_df.filter(
            is_since_cutoff & (col("first_fetched_at") < cutoff)
        ).select("ticker")
        days = self.days(Selection(last_day=cutoff.astimezone(UTC).date()))
        window_size = 2
        while days and not pending_df.isEmpty():
            pages_df = self.read_days(days[-window_size:])
            days = days[:-window_size]
            window_size = 2 * window_size
            earlier_df = _get_latest_pointers(
                _build_fetch_pointers(pages_df.filter(~is_since_cutoff))
            )
            earlier_df = materialize(earlier_df.join(pending_df, "ticker", "semi"))
            resolved_df = resolved_df.unionByName(earlier_df)
            pending_df = pending_df.join(earlier_df, "ticker", "anti")
        return resolved_df

    def _pointers(self) -> _FetchPointerTable:
        """Return the pointer table stored in the current version, building it if missing."""
        pointer_table = _FetchPointerTable(
            self.spark, f"{self._writable_copy()}/_latest"
        )
        if pointer_table.current_path() is None:
            pointer_table.replace(
                _get_latest_pointers(_build_fetch_pointers(self.read()))
            )
        return pointer_table
