"""Readers for the raw files that brokers, archives and crawlers deliver."""

from __future__ import annotations

import csv
import re
from functools import reduce
from http import HTTPStatus
from urllib.parse import unquote

from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    format_string,
    get,
    lit,
    make_valid_utf8,
    min_by,
    monotonically_increasing_id,
    posexplode,
    raise_error,
    regexp_extract,
    split,
    struct,
    timestamp_micros,
    trim,
    try_url_decode,
    unix_micros,
    url_encode,
    when,
)

from tickertide import schemas
from tickertide.functions.news import extract_page_ticker
from tickertide.operators.catalog import LISTING_COLUMNS
from tickertide.operators.lookup import Lookup
from tickertide.sources import mounted
from tickertide.sources.files import Folder
from tickertide.workspace import limit_listing_parallelism, materialize

ASSET_CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

FEED_WITH_PATH_SCHEMA = schemas.extend_schema(
    schemas.POST_FEED, file_path=schemas.STRING
)

# Default English boosters, dampeners and negators, used when no custom list is provided. The stems
# form negative contractions, with and without the apostrophe.
_CONTRACTION_STEMS = """ai are ca could did do does had has have is might must need sha should was
    were wo would"""
ENGLISH_MODIFIERS = {
    "booster": """absolutely completely considerably deeply enormously entirely especially
        exceptionally extremely fully greatly highly hugely incredibly more most particularly quite
        really remarkably so substantially thoroughly totally tremendously utterly very""".split(),
    "dampener": """almost barely hardly less little marginally occasionally partly scarcely
        slightly somewhat""".split(),
    "negator": [
        *"cannot despite neither never none nor not nothing nowhere rarely seldom without".split(),
        *(
            stem + suffix
            for stem in _CONTRACTION_STEMS.split()
            for suffix in ("n't", "nt")
        ),
    ],
}

_PAGE_FILE_PATTERN = r"/(-?[0-9]+)-([^/@]*)(?:@(-?[0-9]{1,18})@(-?[0-9]*))?\.html\z"


def list_files(spark: SparkSession, directory: str) -> DataFrame:
    """Recursively list each file's ``path``, ``length`` and ``modified_at`` without opening it."""
    roots = Folder(spark, directory).matches()
    if roots and roots[0].startswith(mounted.SCHEME):
        return mounted.list_files(spark, roots)
    files_df = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(directory)
    )
    return files_df.select(
        "path", "length", col("modificationTime").alias("modified_at")
    )


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so the path is matched literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def collect_escaped_paths(files_df: DataFrame) -> list[str]:
    """Collect sorted, distinct, escaped paths, since Spark's readers cannot take a DataFrame."""
    return [
        escape_glob(path) for (path,) in sorted(set(files_df.select("path").collect()))
    ]


def read_word_list(spark: SparkSession, path: str) -> DataFrame:
    """Read text files with one ``word`` per line."""
    return spark.read.text(path).toDF("word")


def default_stop_words(spark: SparkSession, language: str = "english") -> DataFrame:
    """Return Spark's built-in stop words, for use when no custom list is provided."""
    words = StopWordsRemover.loadDefaultStopWords(language)
    return spark.createDataFrame([(word,) for word in words], schemas.WORD_LIST)


def read_lexicon(spark: SparkSession, path: str) -> DataFrame:
    """Read a TSV lexicon of line number, token and valence, with no quoting or escaping."""
    reader = spark.read.schema(schemas.LEXICON).options(
        sep="\t", quote="", mode="FAILFAST"
    )
    return reader.csv(path).fillna({"token": ""})


def write_lexicon(lexicon_df: DataFrame, path: str) -> None:
    """Write a lexicon in the format expected by ``read_lexicon``."""
    fields = [
        coalesce(col(name).cast("string"), lit("")) for name in schemas.LEXICON.names
    ]
    lexicon_df.select(concat_ws("\t", *fields)).write.text(path)


def read_unnumbered_lexicon(spark: SparkSession, path: str) -> DataFrame:
    """Read one lexicon file in its published format (token, valence), ignoring extra columns."""
    lines = posexplode(split("value", r"\r?\n")).alias("index", "line")
    fields = split("line", "\t")
    return (
        spark.read.text(path, wholetext=True)
        .select(lines)
        .filter(col("line") != "")
        .select(
            (col("index") + 1).cast("long").alias("line_no"),
            get(fields, 0).alias("token"),
            get(fields, 1).try_cast("double").alias("valence"),
        )
    )


def _read_csv_catalog(spark: SparkSession, header: str, paths: list[str]) -> DataFrame:
    """Read CSV files that share a header, ignoring column name case and unknown columns."""
    column_names = [name.strip().lower() for name in next(csv.reader([header]))]
    if missing := [name for name in LISTING_COLUMNS if name not in column_names]:
        raise schemas.SchemaError(f"{paths[0]}: the header lacks {', '.join(missing)}")
    reader = spark.read.schema(
        ", ".join(f"field_{i} string" for i in range(len(column_names)))
    )
    raw_df = reader.options(mode="FAILFAST", nullValue="\0", **ASSET_CSV_OPTIONS).csv(
        paths
    )
    columns_by_name = dict(zip(column_names, map(col, raw_df.columns), strict=True))
    fields = (
        columns_by_name.get(f.name, lit(None)).try_cast(f.dataType)
        for f in schemas.ASSETS
    )
    return raw_df.select(*fields).toDF(*schemas.ASSETS.names)


def _group_files_by_header(spark: SparkSession, path: str) -> dict[str, list[str]]:
    position = struct(
        "_metadata.file_block_start", monotonically_increasing_id()
    ).alias("place")
    lines_df = spark.read.text(path).select("_metadata.file_path", "value", position)
    non_blank_df = lines_df.filter(trim("value") != "")
    paths_by_header: dict[str, list[str]] = {}
    for file_path, header in (
        non_blank_df.groupBy("file_path").agg(min_by("value", "place")).collect()
    ):
        paths_by_header.setdefault(header, []).append(escape_glob(unquote(file_path)))
    return paths_by_header


def read_assets(spark: SparkSession, path: str, file_format: str) -> DataFrame:
    """Read the asset catalog from ``json`` lines, ``csv`` with a header, or ``parquet``.

    Only symbol, name and exchange are required. Each CSV file is parsed using its own header; an
    empty field is null and a quoted empty field is an empty string. Malformed records fail the
    read, since an incomplete catalog would silently drop mentions.
    """
    reader = spark.read.schema(schemas.ASSETS).option("mode", "FAILFAST")
    if file_format == "csv":
        dfs = (
            _read_csv_catalog(spark, *group)
            for group in _group_files_by_header(spark, path).items()
        )
        return reduce(DataFrame.union, dfs, reader.parquet())
    if file_format not in ("json", "parquet"):
        raise ValueError("the catalog format must be one of json, csv, parquet")
    return reader.load(path, file_format)


def read_modifier_words(spark: SparkSession, path: str) -> DataFrame:
    """Read TSV rows of a word and its kind: booster, dampener or negator."""
    reader = spark.read.schema(schemas.MODIFIER_WORDS)
    return reader.options(sep="\t", quote="", mode="FAILFAST").csv(path)


def default_modifier_words(spark: SparkSession) -> DataFrame:
    """Return ``ENGLISH_MODIFIERS`` as a DataFrame."""
    rows = [(word, kind) for kind, words in ENGLISH_MODIFIERS.items() for word in words]
    return spark.createDataFrame(rows, schemas.MODIFIER_WORDS)


def read_post_files(spark: SparkSession, paths: list[str]) -> DataFrame:
    """Read archived posts from Parquet. Raise ``SchemaError`` on missing or mistyped columns."""
    with limit_listing_parallelism(spark):
        posts_df = spark.read.parquet(*paths, mergeSchema=True)
    schemas.validate_schema("the landed posts", posts_df.schema, schemas.POSTS)
    return posts_df


def read_feed_files(
    spark: SparkSession, paths: list[str], first_id: int = 1
) -> tuple[DataFrame, int]:
    """Read JSON lines as ``FEED_WITH_PATH_SCHEMA`` rows and return them with the line count.

    ``landed_at`` is the file's modification time. ``line_id`` increments from ``first_id``,
    ordered by file path and position within the file. IDs are derived from the line count of each
    file split, which avoids sorting or shuffling the lines.
    """
    if not paths:
        return spark.read.schema(FEED_WITH_PATH_SCHEMA).parquet(), 0
    split_keys = ["file_path", "file_block_start"]
    with limit_listing_parallelism(spark):
        lines_df = spark.read.text(paths).select(
            col("_metadata.file_path"),
            col("_metadata.file_block_start"),
            monotonically_increasing_id().alias("position"),
            col("_metadata.file_name"),
            col("_metadata.file_modification_time").alias("landed_at"),
            col("value").alias("payload"),
        )
    # This unpartitioned window processes only one row per split, regardless of the line count.
    cumulative_lines = F.sum("lines").over(Window.orderBy(*split_keys))
    splits_df = materialize(
        lines_df.groupBy(*split_keys)
        .agg(count("*").alias("lines"), F.min("position").alias("first"))
        .withColumn("first_id", first_id + cumulative_lines - col("lines"))
    )
    offset = col("position") - col("first")
    line_id = when(
        offset.between(0, col("lines") - 1), col("first_id") + offset
    ).otherwise(
        raise_error(
            "the files were split differently when they were counted; pack them again"
        )
    )
    numbered_df = (
        Lookup.measured(splits_df)
        .join_to(lines_df, split_keys, "left")
        .withColumn("line_id", line_id)
    )
    return (
        numbered_df.select(*FEED_WITH_PATH_SCHEMA.names),
        splits_df.agg(F.sum("lines")).first()[0] or 0,
    )


def page_file_name(
    page_id: Column,
    page_key: Column,
    fetch_metadata: tuple[Column, Column] | None = None,
) -> Column:
    """Build the file name for a crawled page, such as ``17-AMC_retry.html``.

    ``fetch_metadata`` adds the fetch time in epoch microseconds and the HTTP status, as in
    ``17-AMC@1632787200000000@200.html``. An empty status means no response was received.
    """
    parts = [format_string("%s-%s", page_id, url_encode(page_key))]
    if fetch_metadata:
        fetched_at, status = fetch_metadata
        parts += [unix_micros(fetched_at), coalesce(status.cast("string"), lit(""))]
    return concat(concat_ws("@", *parts), lit(".html"))


def read_page_files(
    spark: SparkSession, paths: str | list[str]
) -> tuple[DataFrame, DataFrame]:
    """Read UTF-8 HTML files and return ``quote_pages`` rows and the files with invalid names.

    Names must follow the ``page_file_name`` format. A name without fetch metadata is treated as a
    successful fetch at the file's modification time. For invalid files, only ``path`` and
    ``length`` in bytes are returned.
    """
    with limit_listing_parallelism(spark):
        files_df = (
            spark.read.format("binaryFile")
            .option("pathGlobFilter", "*.html")
            .load(paths)
        )
    return _split_pages_and_invalid_files(
        files_df.withColumnRenamed("modificationTime", "modified_at")
    )


def read_listed_pages(files_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Read pages like ``read_page_files``, from the output of ``list_files``.

    Executors read mounted files directly. Paths are collected to the driver only when the storage
    requires a Hadoop connector.
    """
    path = col("path")
    if not files_df.filter(~path.startswith(mounted.SCHEME)).isEmpty():
        return read_page_files(files_df.sparkSession, collect_escaped_paths(files_df))
    return _split_pages_and_invalid_files(
        mounted.with_content(files_df.filter(path.endswith(".html")))
    )


def _split_pages_and_invalid_files(files_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    raw_id, encoded_key, micros, status = (
        regexp_extract("path", _PAGE_FILE_PATTERN, n) for n in range(1, 5)
    )
    page_id = raw_id.try_cast("long")
    page_key = try_url_decode(encoded_key)
    has_fetch_metadata = micros != ""
    is_valid = page_id.isNotNull() & page_key.isNotNull()
    fetched_at = coalesce(timestamp_micros(micros.try_cast("long")), "modified_at")
    pages_df = files_df.filter(is_valid).select(
        page_id.alias("page_id"),
        page_key.alias("page_key"),
        extract_page_ticker(page_key).alias("ticker"),
        fetched_at.alias("fetched_at"),
        when(has_fetch_metadata, status.try_cast("int"))
        .otherwise(HTTPStatus.OK.value)
        .alias("status"),
        make_valid_utf8(col("content").cast("string")).alias("html"),
    )
    return pages_df, files_df.filter(~is_valid).select("path", "length")
