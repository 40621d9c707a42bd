"""Crawls with many small files are listed and read on executors, never collected to the driver."""

from __future__ import annotations

import pytest
from pyspark.errors import AnalysisException

from tests.support import (
    assert_same_rows,
    july,
    make_feed_line,
    page,
    make_post,
    session_setting,
)
from tickertide.jobs import ingest
from tickertide.jobs.deliveries import DeliveryRecords, load_delivery
from tickertide.sources import landed, stored
from tickertide.sources.pages import PageTable
from tickertide.sources.posts import PostTable
from tickertide.sources.tables import InputTables

NUM_FILES = 120


@pytest.fixture
def crawl(spark, tmp_path, monkeypatch):
    """Create a directory of page files and patch collect() to fail on NUM_FILES or more rows."""
    df_class = type(spark.range(0))
    original_collect = df_class.collect

    def guarded_collect(df):
        rows = original_collect(df)
        assert len(rows) < NUM_FILES
        return rows

    monkeypatch.setattr(df_class, "collect", guarded_collect)
    crawl_dir = tmp_path / "landed" / "pages"
    crawl_dir.mkdir(parents=True)
    html = page(0, "GME", "2021-07-02", ("Jul-01-21 x", "good"))[-1]
    for page_id in range(NUM_FILES):
        (crawl_dir / f"{page_id}-GME.html").write_text(html)
    return crawl_dir


def test_pack_page_files_does_not_collect_paths(spark, crawl, tmp_path):
    pages = PageTable(spark, str(tmp_path / "table"))
    ingest.pack_page_files(str(crawl), pages)
    assert_same_rows(pages.read().select("page_id"), zip(range(NUM_FILES)))


def test_list_files_matches_spark_binary_file_reader(spark, tmp_path):
    visible_files = ["a b%20+é[1].html", "sub/deep/b.txt", "_day=1/c.html"]
    for name in [
        *visible_files,
        ".d",
        "_SUCCESS",
        "_temporary/e.html",
        "f.html._COPYING_",
        "empty",
    ]:
        (file := tmp_path / "crawl 1" / name).parent.mkdir(parents=True, exist_ok=True)
        file.write_text("" if name == "empty" else name)
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", True)
    for path in (
        f"file://{tmp_path}/crawl 1",
        f"{tmp_path}/c*",
        f"{tmp_path}/crawl 1/{visible_files[1]}",
    ):
        expected = reader.load(path).select("path", "length", "modificationTime")
        assert_same_rows(landed.list_files(spark, path), expected)
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        landed.list_files(spark, f"{tmp_path}/missing")


def test_pack_page_files_reads_from_non_local_filesystem(spark, tmp_path):
    (crawl_dir := tmp_path / "crawl").mkdir()
    (crawl_dir / "1-GME.html").write_text("<p>")
    pages = PageTable(spark, str(tmp_path / "table"))
    with session_setting(
        spark, "fs.viewfs.mounttable.crawls.link./in", crawl_dir.as_uri()
    ):
        ingest.pack_page_files("viewfs://crawls/in", pages)
    assert_same_rows(pages.read().select("ticker", "html"), [("GME", "<p>")])


def test_load_delivery_does_not_collect_page_paths(spark, inputs_with, crawl, tmp_path):
    feed_file = crawl.with_name("feed")
    feed_file.write_text(
        make_feed_line(1, "2021-07-01", make_post(1, "2021-07-01", "GME"))[-1]
    )
    classes = (
        PostTable,
        PageTable,
        stored.MentionTable,
        stored.SentimentTable,
        DeliveryRecords,
    )
    *tables, state_store = (cls(spark, f"{tmp_path}/{cls.__name__}") for cls in classes)
    load_delivery(
        inputs_with(),
        *tables,
        state_store,
        feed_files=str(feed_file),
        page_files=str(crawl),
    )
    inserted_values = {"mentions": 1.0, "sentiment": 0.4588}
    expected = [
        (1, table, "GME", july(1), None, value)
        for table, value in inserted_values.items()
    ]
    assert_same_rows(state_store.change_log.read(), expected)


def test_initial_load_does_not_collect_page_paths(spark, crawl, tmp_path):
    file_contents = {
        "common_words": "yolo",
        "catalog": '{"symbol": "GME"}',
        "lexicon": "1\tgood\t2.0",
    }
    for name, text in file_contents.items():
        crawl.with_name(name).write_text(text)
    crawl.with_name("feed").mkdir()
    classes = InputTables, PostTable, stored.InvalidLineTable
    inputs, *tables = (cls(spark, f"{tmp_path}/{cls.__name__}") for cls in classes)
    ingest.load_landed_files(str(crawl.parent), inputs, *tables)
    assert inputs["quote_pages"].count() == NUM_FILES
