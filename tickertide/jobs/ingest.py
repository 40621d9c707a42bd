"""Jobs that ingest landed files into the typed tables that other jobs read as inputs.

A ``target`` path must be a new directory, except for the feed and page tables, which are
appended to.
"""

from __future__ import annotations

import logging
from typing import Literal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from tickertide import schemas
from tickertide.operators import feed
from tickertide.operators.catalog import listed_symbols, listing_report
from tickertide.operators.posts import with_post_date
from tickertide.operators.words import (
    deduplicate_lexicon,
    deduplicate_modifiers,
    build_removal_word_report,
)
from tickertide.sources import landed
from tickertide.sources.files import Folder, append_files, write_and_read
from tickertide.sources.manifest import FileBatch, FileManifest
from tickertide.sources.pages import PageTable
from tickertide.sources.posts import PostHistory, PostTable
from tickertide.sources.stored import FeedPostTable, InvalidLineTable
from tickertide.sources.tables import InputTables
from tickertide.workspace import materialize

log = logging.getLogger(__name__)


def _append_feed_lines(delivery: FileBatch, target: str) -> DataFrame:
    """Append a delivery's lines to a feed table, skipping any written by an interrupted attempt."""
    lines_df = missing_df = delivery.feed_lines()
    if delivery.is_retry and Folder(lines_df.sparkSession, target).exists():
        existing_df = lines_df.sparkSession.read.schema(
            landed.FEED_WITH_PATH_SCHEMA
        ).parquet(target)
        min_line_id = lines_df.agg(F.min("line_id")).first()[0] or 0
        missing_df = lines_df.join(
            existing_df.filter(col("line_id") >= min_line_id), "line_id", "left_anti"
        )
    append_files(missing_df.write, target)
    return lines_df


def pack_feed_files(spark: SparkSession, source: str, target: str) -> DataFrame:
    """Append the post archive's new JSON Lines files to a Parquet feed table and return the table.

    A manifest in the table directory tracks processed files, so they are not read again.
    """
    for delivery in FileManifest(spark, f"{target}/_manifest").deliveries(feed=source):
        _append_feed_lines(delivery, target)
    return spark.read.schema(schemas.POST_FEED).parquet(target)


def _parse_lines(lines_df: DataFrame) -> DataFrame:
    """Parse and materialize feed lines for reuse, keeping the raw payload only for invalid ones."""
    payload = when(col("reason").isNotNull(), col("payload"))
    return materialize(feed.decode_lines(lines_df).withColumn("payload", payload))


def validate_delivery_lines(
    lines_df: DataFrame, quarantine: InvalidLineTable, delivery: FileBatch
) -> DataFrame:
    """Quarantine a delivery's invalid lines and return the valid ones as post versions."""
    parsed_df = _parse_lines(lines_df)
    quarantine.append_once(feed.invalid_lines(parsed_df), delivery.load_id)
    return feed.feed_versions(parsed_df)


def validate_feed(inputs: InputTables, quarantine: InvalidLineTable) -> DataFrame:
    """Quarantine invalid feed lines and return the valid ones, parsed.

    The feed is parsed only once. Valid and quarantined row counts must add up to the input count.
    """
    inputs.check("post_feed")
    is_valid = col("reason").isNull()
    parsed_df = _parse_lines(inputs.spread("post_feed"))
    quarantine.replace(feed.invalid_lines(parsed_df))
    input_count, valid_count, invalid_count = (
        df.count()
        for df in (inputs["post_feed"], parsed_df.filter(is_valid), quarantine.read())
    )
    log.info(
        "read %d feed lines: %d valid, %d quarantined",
        input_count,
        valid_count,
        invalid_count,
    )
    if valid_count + invalid_count != input_count:
        raise RuntimeError(
            f"{valid_count} valid and {invalid_count} quarantined lines, but {input_count} were read"
        )
    return parsed_df.filter(is_valid)


def load_post_feed(
    inputs: InputTables, target: FeedPostTable, quarantine: InvalidLineTable
) -> None:
    """Load the latest valid version of each post in the feed, quarantining invalid lines."""
    target.replace(
        with_post_date(feed.get_latest_versions(validate_feed(inputs, quarantine)))
    )


def start_post_table(inputs: InputTables, target: PostTable) -> None:
    """Initialize the stored post table with the archive's deduplicated posts."""
    inputs.check("submissions")
    target.start(inputs["submissions"])


def merge_post_feed(
    inputs: InputTables, target: PostTable, quarantine: InvalidLineTable
) -> None:
    """Upsert the feed's posts into the stored post table, reading only the affected partitions."""
    changed_days = target.merge(feed.feed_versions(validate_feed(inputs, quarantine)))
    log.info("the feed changed posts of %d days", len(changed_days))


def record_post_history(
    inputs: InputTables, target: PostHistory, quarantine: InvalidLineTable
) -> None:
    """Idempotently add post versions from the archive and the feed to a post history table."""
    inputs.check("submissions", "post_feed")
    feed_versions_df = feed.feed_versions(validate_feed(inputs, quarantine))
    changed_days = target.add(
        feed.archive_versions(inputs["submissions"]).unionByName(feed_versions_df)
    )
    log.info("recorded new versions of posts of %d days", len(changed_days))


def load_asset_catalog(
    spark: SparkSession,
    source: str,
    target: str,
    file_format: Literal["json", "csv", "parquet"] = "json",
) -> DataFrame:
    """Load catalog files into a listings table and write their symbols to ``<target>.symbols``."""
    assets_df = landed.read_assets(spark, source, file_format)
    listings_df = write_and_read(listing_report(assets_df), target)
    listed_symbols(listings_df).write.parquet(f"{target}.symbols")
    return listings_df


def load_removal_words(
    spark: SparkSession, common_words: str, target: str, stop_words: str | None = None
) -> DataFrame:
    """Combine common words and stop words (default: Spark's English list) into removal words."""
    if stop_words:
        stop_words_df = landed.read_word_list(spark, stop_words)
    else:
        stop_words_df = landed.default_stop_words(spark)
    words_df = build_removal_word_report(
        landed.read_word_list(spark, common_words), stop_words_df
    )
    return write_and_read(words_df, target)


def load_lexicon(
    spark: SparkSession, source: str, target: str, unnumbered: bool = False
) -> DataFrame:
    """Load a tab-separated lexicon, deduplicated by token, and warn of lines without a valence."""
    reader = landed.read_unnumbered_lexicon if unnumbered else landed.read_lexicon
    lines_df = reader(spark, source)
    if skipped_count := lines_df.filter(col("valence").isNull()).count():
        log.warning("left out %d lexicon lines without a valence", skipped_count)
    return write_and_read(deduplicate_lexicon(lines_df), target).drop("line_no")


def load_modifier_words(
    spark: SparkSession, target: str, source: str | None = None
) -> DataFrame:
    """Load tab-separated (word, kind) pairs, defaulting to the built-in English modifiers.

    Valid kinds are booster, dampener and negator. A file with an unknown kind, or conflicting kinds
    for one word, is rejected because it would silently change scores.
    """
    if source:
        modifiers_df = deduplicate_modifiers(landed.read_modifier_words(spark, source))
    else:
        modifiers_df = deduplicate_modifiers(landed.default_modifier_words(spark))
    is_valid_kind = col("kind").isin(*landed.ENGLISH_MODIFIERS)
    if invalid_row := modifiers_df.filter(~is_valid_kind.eqNullSafe(True)).first():
        raise ValueError(
            f"{source}: {invalid_row.word!r} must be a booster, a dampener or a negator"
        )
    return write_and_read(modifiers_df, target)


def ingest_page_files(delivery: FileBatch, target: PageTable) -> None:
    """Add a delivery's ``pages`` files to a page table, quarantining those with invalid names."""
    if "pages" in delivery.counts:
        pages_df, invalid_df = landed.read_listed_pages(delivery.files("pages"))
        if invalid_count := (
            invalid_df := materialize(invalid_df.hint("rebalance"))
        ).count():
            target.strays.append_once(invalid_df, delivery.load_id)
            log.warning("quarantined %d page files with unusable names", invalid_count)
        target.add(pages_df)


def pack_page_files(source: str, target: PageTable) -> None:
    """Append a crawler's new HTML files, one per fetch, to a page table.

    Previously processed files are not read again, and fetches already in the table are skipped.
    Files whose names do not identify a page are listed in the table's ``strays`` quarantine.
    """
    for delivery in target.manifest.deliveries(pages=source):
        ingest_page_files(delivery, target)


def load_landed_files(
    source: str,
    inputs: InputTables,
    posts: PostTable,
    quarantine: InvalidLineTable,
    catalog_format: Literal["json", "csv", "parquet"] = "json",
    unnumbered_lexicon: bool = False,
    pages: PageTable | None = None,
) -> None:
    """Load raw files into a new input directory and upsert the feed into the post table.

    ``source`` contains a file or directory for each of ``common_words``, ``stop_words``,
    ``catalog``, ``lexicon``, ``modifier_words``, ``feed`` and ``pages``. English defaults apply if
    ``stop_words`` or ``modifier_words`` is missing. Pages are written to the input directory unless
    a persistent page table is given. Feed and page files already ingested into those tables are not
    read again. Afterwards, the daily refresh can run on ``inputs``, ``posts`` and ``pages``.
    """
    spark, table_path = inputs.spark, inputs.path
    source_paths = {name: f"{source}/{name}" for name in Folder(spark, source).names()}
    stop_words = source_paths.get("stop_words")
    words_df = load_removal_words(
        spark, f"{source}/common_words", table_path("common_words"), stop_words
    )
    words_df.filter(col("stop_count") > 0).write.parquet(table_path("stop_words"))
    load_asset_catalog(spark, f"{source}/catalog", table_path("assets"), catalog_format)
    load_lexicon(spark, f"{source}/lexicon", table_path("lexicon"), unnumbered_lexicon)
    load_modifier_words(
        spark, table_path("modifier_words"), source_paths.get("modifier_words")
    )
    pack_page_files(
        f"{source}/pages", pages or PageTable(spark, table_path("quote_pages"))
    )
    manifest = FileManifest(spark, f"{posts.path}/_manifest")
    for delivery in manifest.deliveries(feed=f"{source}/feed"):
        lines_df = _append_feed_lines(delivery, table_path("post_feed"))
        posts.merge(validate_delivery_lines(lines_df, quarantine, delivery))
