"""The Parquet tables that jobs write and the dashboard reads.

Each table is a ``VersionedDirectory``. Appends and partition overwrites modify the current version,
and a full overwrite creates a new one.
"""

from __future__ import annotations

from collections.abc import Callable, Collection, Iterator, Sequence
from contextlib import contextmanager
from functools import partial
from urllib.parse import unquote
from zlib import crc32

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count,
    format_string,
    lit,
    size,
    spark_partition_id,
)
from pyspark.sql.types import StructType

from tickertide import schemas
from tickertide.operators.feed import VERSION_ORDER
from tickertide.operators.lookup import broadcast_if_small
from tickertide.operators.news import STORY
from tickertide.operators.ranking import latest_per_key
from tickertide.schemas import (
    BOOLEAN,
    DATE,
    INT,
    LONG,
    STRING,
    TIMESTAMP,
    extend_schema,
    build_schema,
)
from tickertide.sources.files import (
    Folder,
    ProgressLog,
    VersionedDirectory,
    append_files,
)
from tickertide.sources.selection import SELECT_ALL, Selection
from tickertide.workspace import (
    limit_listing_parallelism,
    materialize,
    setting_unless_set,
)

# Small enough that a chart reads little more than its own symbol, large enough to compress well.
ROWS_PER_ROW_GROUP = 16_384

_LOAD_ID_COLUMN = "load_id"
_MIN_PARTITION_SIZE_CONF = "spark.sql.adaptive.coalescePartitions.minPartitionSize"
# Spark's directory name for a null partition value.
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def _format_partition_values(partitions: Collection) -> set[str]:
    return {_NULL_PARTITION if value is None else str(value) for value in partitions}


def _bloom_filter_options(column: str) -> dict[str, str | int]:
    """Return Parquet options for small row groups with Bloom filters of up to two bytes per row."""
    return {
        "parquet.block.row.count.limit": ROWS_PER_ROW_GROUP,
        f"parquet.bloom.filter.enabled#{column}": "true",
        "parquet.bloom.filter.adaptive.enabled": "true",
        "parquet.bloom.filter.max.bytes": 2 * ROWS_PER_ROW_GROUP,
    }


class StoredTable:
    """A Parquet table with a declared ``schema``, optionally partitioned by ``folders_by``.

    Method names refer to partition values as days because they are nearly always dates. ``key``
    lists the columns that uniquely identify a row within one load.

    A ``Selection`` applies to ``day_column`` and ``symbol_column``. Files are sorted by the latter
    and have Bloom filters on it, so reading one symbol skips unrelated row groups.

    Writes shuffle by the partition column to avoid small files. The shuffle is skipped if files
    would average at least ``file_rows`` rows without it.
    """

    schema: StructType
    key: Sequence[str]
    folders_by: str | None = None
    day_column: str | None = None
    symbol_column: str | None = None
    file_rows: int | None = None

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = path
        self._copies = VersionedDirectory(spark, path)
        self._attempts = ProgressLog(spark, f"{path}/_attempts")

    def current_path(self) -> str | None:
        """Return the current version's plain Parquet directory, for external readers."""
        return self._copies.current()

    def read(self, selection: Selection = SELECT_ALL) -> DataFrame:
        """Read the current rows, if any, listing only the partitions that match ``selection``."""
        partition_filter = (
            None if selection == SELECT_ALL else partial(self._may_hold, selection)
        )
        return self._selected(
            self._read_with_loads(partition_filter).drop(_LOAD_ID_COLUMN), selection
        )

    def read_days(self, partitions: Collection) -> DataFrame:
        """Read the given partitions without listing or scanning any others."""
        return self._read_days_with_loads(partitions).drop(_LOAD_ID_COLUMN)

    def read_without(
        self, load_id: str, partitions: Collection | None = None
    ) -> DataFrame:
        """Read the rows not written by ``load_id``, so a retry can ignore its earlier output."""
        df = (
            self._read_with_loads()
            if partitions is None
            else self._read_days_with_loads(partitions)
        )
        return df.filter(~col(_LOAD_ID_COLUMN).eqNullSafe(load_id)).drop(
            _LOAD_ID_COLUMN
        )

    def days(self, selection: Selection = SELECT_ALL) -> list[str]:
        """Return the sorted values of the existing partitions that match ``selection``."""
        partition_paths = (
            self._folders(version_path) if (version_path := self.current_path()) else {}
        )
        return sorted(
            value for value in partition_paths if self._may_hold(selection, value)
        )

    def days_of(self, df: DataFrame) -> list:
        """Return the distinct partition values of ``df``."""
        return self.distinct_values(df, self._folder())

    @staticmethod
    def distinct_values(df: DataFrame, column: Column) -> list:
        """Collect the distinct values of a partition or file column (bounded cardinality)."""
        return [value for (value,) in df.select(column).distinct().collect()]

    def on_days(self, partitions: Collection) -> Column:
        """Return a predicate matching rows in ``partitions``, which may include None."""
        value = coalesce(self._folder().cast("string"), lit(_NULL_PARTITION))
        return value.isin(sorted(_format_partition_values(partitions)))

    def append(self, df: DataFrame, skip_shuffle: bool = False) -> None:
        """Append rows without deduplicating. ``skip_shuffle`` disables rebalancing by partition."""
        self._append(self._conformed(df), skip_shuffle)

    def append_new(self, df: DataFrame) -> list:
        """Append rows whose key is new to their partition. Return all input partition values."""
        partitions = self.days_of(df)
        if partitions:
            self.append(self._missing_from(self.read_days(partitions), df))
        return partitions

    def append_once(self, df: DataFrame, load_id: str) -> None:
        """Append a load idempotently, skipping rows written by an earlier attempt."""
        df = self._conformed(df).withColumn(_LOAD_ID_COLUMN, lit(load_id))
        if load_id in self._attempts:
            existing = self._read_with_loads().filter(col(_LOAD_ID_COLUMN) == load_id)
            df = self._missing_from(existing, df)
        self._attempts.record(load_id)
        self._append(df)

    def loads(self) -> set[str]:
        """Return the IDs of the loads that ``append_once`` has started."""
        return self._attempts.finished()

    def replace(self, df: DataFrame, load_id: str = "full") -> None:
        """Overwrite the whole table. ``df`` may be derived from the table itself."""
        with self._copies.next_copy(load_id) as version_path:
            with self._writing(self._conformed(df)) as writer:
                writer.parquet(version_path)

    def was_replaced_by(self, load_id: str) -> bool:
        """Return whether the most recent ``replace`` used ``load_id``."""
        version_path = self.current_path()
        return version_path is not None and load_id in self._copies.marks(version_path)

    def replace_days(self, df: DataFrame, partitions: Collection) -> None:
        """Overwrite only the given partitions.

        The new rows are staged first. If the overwrite is interrupted between deleting and adding
        a partition's files, reads use the staged data until the next write completes the overwrite.
        """
        skip_shuffle = False

        def stage_rows(path: str) -> None:
            nonlocal skip_shuffle
            self._conformed(df).write.parquet(path)
            staged_partitions, skip_shuffle = self._layout(self._read_files(path))
            non_empty = _format_partition_values(staged_partitions)
            if unexpected := sorted(non_empty - _format_partition_values(partitions)):
                raise ValueError(
                    f"rows of days that are not being replaced: {unexpected}"
                )
            for value in _format_partition_values(partitions) - non_empty:
                self._emptied_days(path).record(value)

        self.repair()
        if partitions:
            with self._saves(self._writable_copy()).safeguard(
                stage_rows
            ) as staging_path:
                self._swap_days(staging_path, skip_shuffle)

    def repair(self) -> None:
        """Complete any interrupted partition overwrite, so external readers see consistent data."""
        if (version_path := self.current_path()) and (
            staging_path := self._unfinished_swap(version_path)
        ):
            self._swap_days(staging_path)
            self._saves(version_path).mark(staging_path, "applied")

    def retire_days(self, partitions: Collection) -> None:
        """Permanently drop partitions from the table without touching their files."""
        for value in _format_partition_values(partitions):
            self._retired(self._writable_copy()).record(f"{self.folders_by}={value}")

    def expired_paths(self) -> list[str]:
        """Return the directories that readers no longer need.

        These are superseded table and index versions, old staging data, and dropped partitions.
        """
        if not (version_path := self.current_path()):
            return []
        staging = self._saves(version_path)
        pending_path = self._unfinished_swap(version_path)
        children = {
            name: f"{version_path}/{name}"
            for name in Folder(self.spark, version_path).names()
        }
        indexes = (
            p
            for name, p in children.items()
            if name.startswith("_") and p != staging.path
        )
        dropped = self._retired(version_path).finished()
        return [
            *self._copies.superseded(),
            *(
                version
                for path in indexes
                for version in VersionedDirectory(self.spark, path).superseded()
            ),
            *(
                staging_path
                for staging_path in staging.copies()
                if staging_path != pending_path
            ),
            *sorted(
                path for name, path in children.items() if unquote(name) in dropped
            ),
        ]

    def _folder(self) -> Column:
        return col(self.folders_by)

    def _layout(self, df: DataFrame) -> tuple[list, bool]:
        """Return the partition values and whether files would be large enough without a shuffle."""
        if self.file_rows is None:
            return self.days_of(df), False
        assignments = df.select(
            self._folder().alias("day"), spark_partition_id().alias("task")
        )
        surplus = count("*") - size(collect_set("task")).cast("long") * self.file_rows
        surplus_by_partition = dict(assignments.groupBy("day").agg(surplus).collect())
        return list(surplus_by_partition), sum(surplus_by_partition.values()) >= 0

    def _may_hold(self, selection: Selection, partition: str) -> bool:
        has_range = selection.first_day or selection.last_day
        return (
            not has_range
            or self.folders_by != self.day_column
            or selection.overlaps(partition)
        )

    def _selected(self, df: DataFrame, selection: Selection) -> DataFrame:
        return selection.of(df, self.day_column, self.symbol_column)

    def _retired(self, version_path: str) -> ProgressLog:
        return ProgressLog(self.spark, f"{version_path}/_retired")

    def _folders(self, version_path: str) -> dict[str, str]:
        """Map each partition value to its directory, excluding dropped partitions."""
        prefix = f"{self.folders_by}="
        dropped = self._retired(version_path).finished()
        names = [
            name for name in Folder(self.spark, version_path).names() if "=" in name
        ]
        if not all(name.startswith(prefix) for name in names):
            raise ValueError(
                f"{version_path} is not in folders by {self.folders_by}; replace it once"
            )
        return {
            unquote(name).removeprefix(prefix): f"{version_path}/{name}"
            for name in names
            if unquote(name) not in dropped
        }

    def _saves(self, version_path: str) -> VersionedDirectory:
        return VersionedDirectory(self.spark, f"{version_path}/_saved_days")

    def _emptied_days(self, staging_path: str) -> ProgressLog:
        return ProgressLog(self.spark, f"{staging_path}/_emptied")

    def _unfinished_swap(self, version_path: str) -> str | None:
        staging = self._saves(version_path)
        staging_path = staging.current()
        return (
            staging_path
            if staging_path and "applied" not in staging.marks(staging_path)
            else None
        )

    def _swap_days(self, staging_path: str, skip_shuffle: bool = False) -> None:
        df = self._read_files(staging_path).drop(_LOAD_ID_COLUMN)
        self._overwrite_folders(df, skip_shuffle)
        # Dynamic partition overwrite skips partitions with no new rows, so clear them explicitly.
        for value in self._emptied_days(staging_path).finished():
            partition_dir = Folder(
                self.spark, f"{self.current_path()}/{self.folders_by}={value}"
            )
            if partition_dir.names():
                df.drop(self.folders_by).limit(0).write.parquet(
                    partition_dir.path, "overwrite"
                )

    def _overwrite_folders(self, df: DataFrame, skip_shuffle: bool) -> None:
        with self._writing(df, skip_shuffle) as writer:
            dynamic_writer = writer.option("partitionOverwriteMode", "dynamic")
            dynamic_writer.parquet(self._writable_copy(), "overwrite")

    def _append(self, df: DataFrame, skip_shuffle: bool = False) -> None:
        self.repair()
        with self._writing(df, skip_shuffle) as writer:
            append_files(writer, self._writable_copy())

    def _missing_from(self, existing: DataFrame, df: DataFrame) -> DataFrame:
        return df.join(
            existing, [df[c].eqNullSafe(existing[c]) for c in self.key], "left_anti"
        )

    def _read_files(self, *paths: str, **options: str) -> DataFrame:
        schema = extend_schema(self.schema, **{_LOAD_ID_COLUMN: STRING})
        reader = self.spark.read.schema(schema).options(**options)
        with limit_listing_parallelism(self.spark):
            return reader.parquet(*paths).select(*schema.names)

    def _read_days_with_loads(self, partitions: Collection) -> DataFrame:
        values = _format_partition_values(partitions)
        return self._read_with_loads(lambda value: value in values).filter(
            self.on_days(partitions)
        )

    def _read_with_loads(
        self, partition_filter: Callable[[str], bool] | None = None
    ) -> DataFrame:
        """Read the matching partitions, plus all staged rows of an interrupted overwrite."""
        if not (version_path := self.current_path()):
            return self._read_files()
        if partition_filter or self._retired(version_path).exists():
            paths = self._folders(version_path)
            df = self._read_files(
                *map(paths.get, filter(partition_filter, paths)), basePath=version_path
            )
        else:
            df = self._read_files(version_path)
        if self.folders_by and (staging_path := self._unfinished_swap(version_path)):
            staged = self._read_files(staging_path)
            overwritten = [
                *self.days_of(staged),
                *self._emptied_days(staging_path).finished(),
            ]
            df = df.filter(~self.on_days(overwritten)).unionByName(staged)
        return df

    def _conformed(self, df: DataFrame) -> DataFrame:
        schemas.validate_schema(self.path, df.schema, self.schema)
        return df.select(*self.schema.names)

    @contextmanager
    def _writing(
        self, df: DataFrame, skip_shuffle: bool = False
    ) -> Iterator[DataFrameWriter]:
        """Yield a writer. Rebalancing splits large partitions and coalesces small ones.

        Each output directory has a fixed overhead, so even tiny writes use all cores.
        """
        if (partition_column := self.folders_by) is None:
            yield df.write
            return
        df = df.withColumn(partition_column, self._folder())
        options = {}
        if not skip_shuffle:
            df = df.hint("rebalance", partition_column)
        if symbol_column := self.symbol_column:
            df = df.sortWithinPartitions(partition_column, symbol_column)
            options = _bloom_filter_options(symbol_column)
        with setting_unless_set(self.spark, _MIN_PARTITION_SIZE_CONF, "1KB"):
            yield df.write.options(**options).partitionBy(partition_column)

    def _writable_copy(self) -> str:
        if version_path := self.current_path():
            return version_path
        with self._copies.next_copy("empty") as version_path:
            return version_path


class UpsertTable(StoredTable):
    """A merge-on-read table that returns the latest row per ``key``, ordered by ``precedence``.

    Upserts only append, and reads deduplicate. Upsert cost therefore scales with the batch size,
    and repeated or out-of-order upserts are safe. Set ``keys_move`` if versions of the same key
    can be in different partitions.
    """

    precedence: Sequence[str]
    keys_move = False

    def read(self, selection: Selection = SELECT_ALL) -> DataFrame:
        return self._selected(self._winners(self.read_versions()), selection)

    def read_versions(self) -> DataFrame:
        """Read all stored rows, including superseded versions."""
        return super().read()

    def upsert(self, df: DataFrame) -> None:
        """Insert rows for new keys and supersede the rows of existing keys."""
        self._append(self._conformed(df).withColumn(_LOAD_ID_COLUMN, lit("upsert")))

    def compact(self) -> None:
        """Delete superseded rows, rewriting only partitions with superseded or newly loaded rows.

        A row keeps its load ID until it is compacted. Rows without a load ID have unique keys.
        """
        if self.folders_by:
            self.compact_days(*self.days_to_compact())
        elif not self._read_with_loads().dropna(subset=_LOAD_ID_COLUMN).isEmpty():
            self.replace(self.read())

    def days_to_compact(self) -> tuple[list, list]:
        """Return the partitions with a version of a newly loaded key, and the subset to rewrite."""
        existing = self._read_with_loads()
        uncompacted = existing.dropna(subset=_LOAD_ID_COLUMN)
        if not (partitions := self.days_of(uncompacted)) or not self.keys_move:
            return partitions, partitions
        keys = broadcast_if_small(materialize(uncompacted.select(*self.key).distinct()))
        versions = existing.select(
            *self.key, *self.precedence, self.folders_by, _LOAD_ID_COLUMN
        )
        candidates = materialize(versions.join(keys, list(self.key), "left_semi"))
        unchanged = self._winners(candidates).filter(col(_LOAD_ID_COLUMN).isNull())
        return self.days_of(candidates), self.days_of(candidates.exceptAll(unchanged))

    def winners_of(self, partitions: Collection) -> DataFrame:
        """Return the latest version of each key within the given partitions."""
        return self._winners(self.read_days(partitions))

    def compact_days(self, to_scan: Collection, to_rewrite: Collection) -> None:
        """Run the compaction planned by ``days_to_compact``."""
        self.replace_days(
            self.winners_of(to_scan).filter(self.on_days(to_rewrite)), to_rewrite
        )

    def _winners(self, versions: DataFrame) -> DataFrame:
        return latest_per_key(versions, self.key, self.precedence)


class MentionTable(StoredTable):
    """Mentions per listing and day."""

    schema = schemas.DAILY_MENTIONS
    key = ("symbol", "run_date", "name", "exchange")
    folders_by = day_column = "run_date"
    symbol_column = "symbol"


class SentimentTable(StoredTable):
    """News sentiment per ticker and day.

    Charts read one ticker across all dates, while upserts touch all tickers on recent dates. To
    serve both, the ``shelf`` partition column combines ticker hash bucket and year: ``07_2021``.
    """

    schema = schemas.DAILY_SENTIMENT
    key = ("ticker", "news_date")
    folders_by = "shelf"
    day_column, symbol_column = "news_date", "ticker"
    buckets = 16

    def _folder(self) -> Column:
        bucket = F.crc32(col("ticker").cast("binary")) % self.buckets
        return format_string("%02d_%04d", bucket, F.year("news_date"))

    def _may_hold(self, selection: Selection, partition: str) -> bool:
        bucket, year = partition.split("_")
        symbol = selection.symbol
        has_range = selection.first_day or selection.last_day
        matches_bucket = (
            symbol is None or bucket == f"{crc32(symbol.encode()) % self.buckets:02d}"
        )
        return matches_bucket and (not has_range or selection.overlaps(year))


class SignalTable(StoredTable):
    """Each stock's forum and news signals per trading day."""

    schema = build_schema(
        symbol=STRING,
        trading_day=DATE,
        mention_count=LONG,
        author_count=LONG,
        headline_count=LONG,
        prior_mentions=LONG,
        compound=schemas.DOUBLE,
    )
    key = ("symbol", "trading_day")
    folders_by = day_column = "trading_day"
    symbol_column = "symbol"


class FeedPostTable(StoredTable):
    """Feed posts, each with its source line ID."""

    schema = extend_schema(schemas.POSTS, line_id=LONG, post_date=DATE)
    key = ("post_id",)
    folders_by = "post_date"


class PostVersionTable(UpsertTable):
    """Every version of every post, with its source feed line (null for archive versions)."""

    schema = extend_schema(
        schemas.POSTS, landed_at=TIMESTAMP, line_id=LONG, post_date=DATE
    )
    key = ("post_id",)
    precedence = VERSION_ORDER
    folders_by = "post_date"
    keys_move = True


class InvalidLineTable(StoredTable):
    """Quarantine table for feed lines that cannot be loaded."""

    schema = build_schema(line_id=LONG, file_name=STRING, reason=STRING, payload=STRING)
    key = ("line_id",)
    folders_by = "reason"


class RejectedRowTable(StoredTable):
    """Quarantine table for news rows that cannot be parsed into a dated headline."""

    schema = build_schema(
        page_id=LONG, row_idx=INT, ticker=STRING, stamp=STRING, reason=STRING
    )
    key = ("page_id", "row_idx")


_STORY_SCHEMA = StructType([schemas.HEADLINES[name] for name in STORY])


class StoryArchiveTable(StoredTable):
    """Deduplicated news stories, with page counts and first and last fetch times."""

    schema = extend_schema(
        _STORY_SCHEMA,
        was_archived=BOOLEAN,
        page_count=LONG,
        first_fetched_at=TIMESTAMP,
        last_fetched_at=TIMESTAMP,
    )
    key = STORY
    folders_by = "news_date"


class StoryOccurrenceTable(StoredTable):
    """One row per story and page it appeared on."""

    schema = extend_schema(_STORY_SCHEMA, page_id=LONG, fetched_at=TIMESTAMP)
    key = (*STORY, "page_id")
    folders_by = "news_date"


class SenseModelTable(StoredTable):
    """Weights for how strongly each context term indicates that a symbol is an ordinary word.

    ``examples`` only determines which terms to broadcast and does not affect predictions.
    """

    schema = build_schema(term=STRING, weight=schemas.DOUBLE, examples=LONG)
    key = ("term",)


class SenseCountTable(StoredTable):
    """Counts of occurrences, rule-based mentions and model-based mentions per symbol and day."""

    schema = build_schema(
        symbol=STRING,
        run_date=DATE,
        occurrence_count=LONG,
        rule_count=LONG,
        stock_count=LONG,
    )
    key = ("symbol", "run_date")
    folders_by = "run_date"
