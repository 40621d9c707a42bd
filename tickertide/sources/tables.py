"""Readers for the input tables, each a Parquet file or directory named ``<name>.parquet``."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field, replace
from datetime import date, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from tickertide import schemas
from tickertide.functions.dates import scan_start
from tickertide.operators.mentions import SymbolMatcher
from tickertide.operators.pages import get_latest_pages
from tickertide.operators.posts import (
    DEFAULT_COMMUNITY,
    filter_created_after,
    filter_by_date_range,
    filter_by_community,
)
from tickertide.operators.scoring import HeadlineScorer
from tickertide.operators.tokenizers import Tokenizer, build_tokenizer
from tickertide.sources.files import Folder
from tickertide.sources.pages import PageTable
from tickertide.sources.posts import PostHistory
from tickertide.sources.selection import SELECT_ALL, SELECT_NONE, Selection

MENTION_INPUTS = ("submissions", "assets", "common_words", "stop_words")
SENTIMENT_INPUTS = ("quote_pages", "lexicon", "modifier_words")

TableReader = Callable[[Selection], DataFrame]

_MIN_TASK_BYTES = 128 << 10
_ARRIVAL_TIME_COLUMNS = {
    "submissions": "retrieved_at",
    "post_feed": "landed_at",
    "quote_pages": "fetched_at",
}


@dataclass(frozen=True)
class InputTables:
    """Reads the tables in ``schemas.INPUT_TABLES`` from a directory and validates their schemas.

    ``live`` maps table names to readers for other sources, such as a stored table or a database.
    These are called on every read and receive the ``Selection``. ``pages`` overrides
    ``quote_pages``. Posts and pages that arrived at or after ``cut_off`` are excluded.
    ``post_history`` overrides ``submissions`` and also excludes edits from the cutoff onward.
    """

    spark: SparkSession
    folder: str | None = None
    live: Mapping[str, TableReader] = field(default_factory=dict)
    pages: PageTable | None = None
    cut_off: datetime | None = None
    post_history: PostHistory | None = None
    _file_schemas: dict[str, StructType] = field(default_factory=dict, repr=False)

    def __getitem__(self, name: str) -> DataFrame:
        """Read a table's declared columns. Raises ``SchemaError`` if a required one is missing."""
        return self.read(name)

    def read(self, name: str, selection: Selection = SELECT_ALL) -> DataFrame:
        """Read at least the rows matching ``selection``. The caller must filter plain files."""
        reader = self._live_reader(name)
        df = reader(selection) if reader else self._read_files(name)
        arrival_column = _ARRIVAL_TIME_COLUMNS.get(name) if self.cut_off else None
        missing_optional = schemas.OPTIONAL_COLUMNS.get(name, set()) - {
            *df.columns,
            arrival_column,
        }
        expected_schema = StructType(
            [f for f in schemas.INPUT_TABLES[name] if f.name not in missing_optional]
        )
        schemas.validate_schema(name, df.schema, expected_schema)
        if arrival_column:
            df = df.filter(
                col(arrival_column).isNull() | (col(arrival_column) < self.cut_off)
            )
        return (
            df
            if df.columns == expected_schema.names
            else df.select(*expected_schema.names)
        )

    def with_live(self, **readers: TableReader) -> InputTables:
        """Return a copy that uses custom table readers, such as ``submissions=posts.read``."""
        return replace(self, live={**self.live, **readers})

    def with_pages(self, pages: PageTable) -> InputTables:
        """Return a copy that reads quote pages from a page table."""
        return replace(self, pages=pages)

    def with_post_history(self, history: PostHistory) -> InputTables:
        """Return a copy that reads posts from a history table, as of the cutoff."""
        if "submissions" in self.live:
            raise ValueError("posts come from either a post table or a post history")
        return replace(self, post_history=history)

    def before(self, cut_off: datetime) -> InputTables:
        """Return a copy that reads the inputs as of ``cut_off`` (exclusive)."""
        return replace(self, cut_off=cut_off)

    def spread(self, name: str) -> DataFrame:
        """Read a compute-heavy table, repartitioning it if the scan would leave cores idle.

        Text compresses so well that even a small split can be expensive to process. A table with
        enough splits is not shuffled.
        """
        df = self[name]
        if self._live_reader(name):
            return df
        num_splits = df.rdd.getNumPartitions()
        num_cores = self.spark.sparkContext.defaultParallelism
        if 2 * num_splits > num_cores:
            return df
        num_tasks = min(
            num_cores,
            Folder(self.spark, self.path(name)).size_bytes() // _MIN_TASK_BYTES,
        )
        return (
            df.repartition(num_tasks, df.columns[0]) if num_tasks > num_splits else df
        )

    def read_all(
        self, *names: str, selection: Selection = SELECT_ALL
    ) -> list[DataFrame]:
        """Read tables concurrently, since each needs a file listing and a small Spark job."""
        with ThreadPoolExecutor() as pool:
            return list(pool.map(lambda name: self.read(name, selection), names))

    def check(self, *names: str) -> None:
        """Validate that the tables are readable, to fail fast before anything is written."""
        self.read_all(*names, selection=SELECT_NONE)

    def path(self, name: str) -> str:
        """Return a table's path in the input directory."""
        if self.folder is None:
            raise ValueError(f"no folder was given to read {name} from")
        return f"{self.folder}/{name}.parquet"

    def posts(
        self,
        community: str = DEFAULT_COMMUNITY,
        first_day: date | None = None,
        last_day: date | None = None,
    ) -> DataFrame:
        """Return a community's submissions, including duplicates, in an optional UTC date range."""
        posts = filter_by_community(
            self.read("submissions", Selection(first_day, last_day)), community
        )
        return filter_by_date_range(posts, first_day, last_day)

    def recent_posts(
        self, as_of: date, community: str = DEFAULT_COMMUNITY
    ) -> DataFrame:
        """Return the daily run's ``posts``: those created after the start of the previous day."""
        start = scan_start(as_of)
        return filter_created_after(self.posts(community, start.date()), start)

    def latest_pages(self, tickers: DataFrame) -> DataFrame:
        """Return the latest successfully fetched page for each ticker."""
        if table := self._page_table():
            return table.pages_at(table.latest_fetches(tickers, self.cut_off))
        return get_latest_pages(self.spread("quote_pages"), tickers)

    def tokenizer(self) -> Tokenizer:
        """Build a title tokenizer from the input word lists."""
        return build_tokenizer(*self.read_all("common_words", "stop_words"))

    def matcher(self) -> SymbolMatcher:
        """Build a symbol matcher from the input asset catalog and word lists."""
        return SymbolMatcher.from_tables(
            *self.read_all("assets", "common_words", "stop_words")
        )

    def scorer(
        self, scorer_cls: type[HeadlineScorer] = HeadlineScorer
    ) -> HeadlineScorer:
        """Build a headline scorer from the input lexicon and modifier words."""
        return scorer_cls.from_tables(*self.read_all("lexicon", "modifier_words"))

    def _page_table(self) -> PageTable | None:
        """Return the configured page table, or the one at the ``quote_pages`` path, if any."""
        if self.pages or "quote_pages" in self.live:
            return self.pages
        table = PageTable(self.spark, self.path("quote_pages"))
        return table if Folder(self.spark, table.manifest.path).exists() else None

    def _live_reader(self, name: str) -> TableReader | None:
        if name == "quote_pages" and (table := self._page_table()):
            return table.read
        if name == "submissions" and self.post_history:
            return partial(self.post_history.posts, before=self.cut_off)
        return self.live.get(name)

    def _read_files(self, name: str) -> DataFrame:
        """Read a table's Parquet files, caching the schema because inference runs a Spark job."""
        if name in self._file_schemas:
            return self.spark.read.schema(self._file_schemas[name]).parquet(
                self.path(name)
            )
        df = self.spark.read.parquet(self.path(name))
        self._file_schemas[name] = df.schema
        return df


InputSource = str | InputTables


def resolve_input_tables(spark: SparkSession, source: InputSource) -> InputTables:
    """Wrap a directory path in ``InputTables``, or return an existing instance unchanged."""
    return source if isinstance(source, InputTables) else InputTables(spark, source)
