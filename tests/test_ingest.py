from __future__ import annotations

from pathlib import Path

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.sql.functions import col

from tests.support import (
    assert_same_rows,
    at,
    list_data_files,
    create_df,
    july,
    make_feed_line,
    make_post,
    collect_rows,
    session_setting,
    stop_after,
)
from tickertide import schemas
from tickertide.jobs import ingest, upkeep
from tickertide.operators import feed
from tickertide.sources import landed
from tickertide.sources.pages import PageTable
from tickertide.sources.posts import PostTable
from tickertide.sources.stored import InvalidLineTable, PostVersionTable

VALID_LINE = '{"id": 1, "created_utc": 2}'

# Synthetic feed lines, most deliberately invalid, mapped to their quarantine reason (None if valid).
LINE_CASES = {
    VALID_LINE: None,
    f" \t{VALID_LINE}\r\n": None,
    '{"created_utc": "4102444799", "x": {"id": "no"}, "id": "0009223372036854775807"}': None,
    None: "blank",
    "": "blank",
    " \t\xa0": "blank",
    VALID_LINE[:-1]: "malformed",
    f"[{VALID_LINE}]": "malformed",
    f"{VALID_LINE} trailing": "malformed",
    f"{VALID_LINE}{VALID_LINE}": "malformed",
    f"{VALID_LINE},{VALID_LINE}": "malformed",
    f"{VALID_LINE},{VALID_LINE}]": "malformed",
    f"{VALID_LINE}]": "malformed",
    VALID_LINE.replace('"', "'"): "malformed",
    '{"id": 1, "created_utc": 2,}': "malformed",
    '{"id": 1, "created_utc": 2, "x": NaN}': "malformed",
    '{"id": 01, "created_utc": 2}': "malformed",
    "42": "malformed",
    "null": "malformed",
    "{}": "bad_id",
    '{"x": {"id": 1}, "created_utc": 2}': "bad_id",
    '{"ID": 1, "created_utc": 2}': "bad_id",
    '{"id": -1, "created_utc": 2}': "bad_id",
    '{"id": 1.0, "created_utc": 2}': "bad_id",
    '{"id": 1e3, "created_utc": 2}': "bad_id",
    '{"id": [1], "created_utc": 2}': "bad_id",
    '{"id": "1\\n", "created_utc": 2}': "bad_id",
    '{"id": "٣", "created_utc": 2}': "bad_id",
    '{"id": 9223372036854775808, "created_utc": 2}': "bad_id",
    '{"id": 1}': "bad_time",
    '{"id": 1, "created_utc": 4102444800}': "bad_time",
    '{"id": 1, "created_utc": 9223372036854775807}': "bad_time",
    '{"id": 1, "created_utc": "yesterday"}': "bad_time",
}


def test_decode_lines_assigns_quarantine_reasons(spark):
    lines = [
        (n, "posts.jsonl", at("2021-07-01"), payload)
        for n, payload in enumerate(LINE_CASES)
    ]
    decoded = feed.decode_lines(create_df(spark, schemas.POST_FEED, lines))
    assert dict(collect_rows(decoded.select("payload", "reason"))) == LINE_CASES


def test_latest_version_takes_all_fields_from_last_valid_line(spark):
    latest_post = make_post(1, "2021-07-01", ' "é"\n🚀 ', author=None)
    lines = [
        make_feed_line(9, "2021-07-02", make_post(1, "2021-07-01", "first")),
        make_feed_line(2, "2021-07-03", make_post(1, "2021-07-01", "tied")),
        make_feed_line(3, "2021-07-03", latest_post),
        (4, "posts.jsonl", at("2021-07-04"), '{"id": 1}'),
    ]
    latest_df = feed.get_latest_versions(
        feed.decode_lines(create_df(spark, schemas.POST_FEED, lines))
    )
    assert_same_rows(latest_df, [(*latest_post[:-1], at("2021-07-03"), 3)])


def test_feed_lines_are_numbered_in_file_order_across_splits(spark, tmp_path):
    files = {"a.jsonl": ["", "x"], "b.jsonl": [f"line {n}" for n in range(500)]}
    (tmp_path / "landed").mkdir()
    for name, lines in files.items():
        (tmp_path / "landed" / name).write_text("\n".join(lines))
    with session_setting(spark, "spark.sql.files.maxPartitionBytes", "700"):
        feed_df = ingest.pack_feed_files(
            spark, str(tmp_path / "landed"), str(tmp_path / "feed")
        )
    ordered_lines = [(name, text) for name, lines in files.items() for text in lines]
    schemas.validate_schema("post_feed", feed_df.schema, schemas.POST_FEED)
    assert_same_rows(
        feed_df.drop("landed_at"), [(n, *row) for n, row in enumerate(ordered_lines, 1)]
    )


def test_incremental_load_appends_only_new_files_with_new_ids(spark, tmp_path):
    source = tmp_path / "landed"
    target = str(tmp_path / "feed")
    source.mkdir()
    for name in ("b.jsonl", "a.jsonl"):
        (source / name).write_text("x\ny\n")
        feed_df = ingest.pack_feed_files(spark, str(source), target)
    expected_files = ["b.jsonl", "b.jsonl", "a.jsonl", "a.jsonl"]
    assert_same_rows(
        feed_df.select("line_id", "file_name"), enumerate(expected_files, start=1)
    )


def test_expiry_deletes_only_superseded_versions(spark, inputs_with, tmp_path):
    archive = [make_post(n, f"2021-07-0{n}", "x") for n in (1, 2, 3)]
    removed = make_post(2, "2021-07-02", "[removed]")
    moved = make_post(3, "2021-07-04", "x")
    table = PostVersionTable(spark, str(tmp_path / "versions"))
    quarantine = InvalidLineTable(spark, str(tmp_path / "invalid"))

    def load_feed(*lines):
        upkeep.load_post_versions(inputs_with(post_feed=lines), table, quarantine)

    upkeep.start_post_versions(inputs_with(submissions=archive * 2), table)
    load_feed(
        make_feed_line(1, "2021-07-09", removed), make_feed_line(2, "2021-07-09", moved)
    )
    unchanged_files = list_data_files(table, july(1))
    counts_by_day = {
        1: (1, 0, 1, 0, 0),
        2: (2, 1, 1, 1, 1),
        3: (1, 1, 0, 0, 0),
        4: (1, 0, 1, 1, 0),
    }
    report = upkeep.expire_superseded_versions(table)
    assert_same_rows(
        report, [(july(day), *counts) for day, counts in counts_by_day.items()]
    )
    assert table.expired_paths() == []

    unchanged_files |= list_data_files(table, july(4))
    load_feed(
        make_feed_line(3, "2021-07-08", make_post(3, "2021-07-05", "an older line"))
    )
    with stop_after(table, "_overwrite_folders"):
        upkeep.expire_superseded_versions(table)
    assert (
        upkeep.expire_superseded_versions(table).filter("versions_erased > 0").isEmpty()
    )
    stored_df = spark.read.parquet(table.current_path()).select(*schemas.POSTS.names)
    assert_same_rows(stored_df, [row[:-1] for row in (archive[0], removed, moved)])
    assert (
        list_data_files(table, july(1)) | list_data_files(table, july(4))
        == unchanged_files
    )


def test_expiry_checks_only_loaded_partitions_and_logs_remaining_snapshots(
    spark, inputs_with, tmp_path, caplog
):
    archive = [make_post(n, f"2021-07-0{n}", "x") for n in (1, 2, 3)]
    inputs = inputs_with(
        submissions=archive, post_feed=[make_feed_line(1, "2021-07-09", archive[1])]
    )
    table = PostVersionTable(spark, str(tmp_path / "versions"))
    for _ in range(2):
        upkeep.start_post_versions(inputs, table)
    upkeep.load_post_versions(
        inputs, table, InvalidLineTable(spark, str(tmp_path / "invalid"))
    )
    assert table.days_to_compact() == ([july(2)], [july(2)])
    upkeep.expire_superseded_versions(table)
    assert table.days_to_compact() == ([], [])
    assert f"{table.path}/v00001" in caplog.text


def test_merge_rewrites_only_changed_partitions(spark, inputs_with, tmp_path):
    days = ["2021-07-01", "2021-07-02", "2021-07-03", "2021-07-02"]
    resent, edited, moved, not_in_feed = (
        make_post(n, day, "x") for n, day in enumerate(days)
    )
    changes = [
        make_post(1, "2021-07-02", None),
        make_post(2, "2021-07-04", "x"),
        make_post(9, "2021-07-04", "y"),
    ]
    inputs = inputs_with(
        submissions=[resent, resent, edited, moved, not_in_feed],
        post_feed=[
            make_feed_line(n, "2021-07-05", row)
            for n, row in enumerate([resent, *changes])
        ],
    )
    table = PostTable(spark, str(tmp_path / "posts"))
    ingest.start_post_table(inputs, table)
    unchanged_partition = Path(table.current_path()) / f"post_date={july(1)}"
    files_before = set(unchanged_partition.iterdir())
    change_types = ("unchanged", "unchanged", "updated", "updated", "inserted")
    arrival_times = [
        *(row[-1] for row in (resent, not_in_feed, edited, moved)),
        at("2021-07-05"),
    ]
    rows = zip(
        [resent, not_in_feed, *changes], arrival_times, change_types, strict=True
    )
    expected = [
        (*row[:-1], arrived_at, change_type, row[1].date())
        for row, arrived_at, change_type in rows
    ]
    for _ in range(2):
        ingest.merge_post_feed(
            inputs, table, InvalidLineTable(spark, str(tmp_path / "invalid"))
        )
        assert_same_rows(table.read(), expected)
    assert set(unchanged_partition.iterdir()) == files_before


def test_merge_interrupted_during_partition_overwrite_loses_no_posts(
    spark, inputs_with, tmp_path
):
    unchanged, original, edited = (
        make_post(n, "2021-07-01", text) for n, text in [(1, "x"), (2, "x"), (2, "y")]
    )
    inputs = inputs_with(
        submissions=[unchanged, original],
        post_feed=[make_feed_line(1, "2021-07-05", edited)],
    )
    table = PostTable(spark, str(tmp_path / "posts"))
    quarantine = InvalidLineTable(spark, str(tmp_path / "invalid"))
    ingest.start_post_table(inputs, table)
    with stop_after(table, "_overwrite_folders"):
        ingest.merge_post_feed(inputs, table, quarantine)
    # Simulate an interrupted commit: the partition's old files are deleted and its new ones are missing.
    spark.range(0).write.parquet(
        f"{table.current_path()}/post_date={july(1)}", "overwrite"
    )
    ingest.merge_post_feed(inputs, table, quarantine)
    stored_df = table.read().select("title", "last_change")
    assert_same_rows(stored_df, [("x", "unchanged"), ("y", "updated")])


@pytest.mark.parametrize("file_format", ["json", "csv", "parquet"])
def test_catalog_text_round_trips_in_every_format(spark, tmp_path, file_format):
    names = [None, "", " padded ", 'A, "B" \\', "two\nlines", "cr\r\nlf"]
    names += ["Müll", "null", "\\N", "#1"]
    assets = [(n, "AB ", name, None, "active", None) for n, name in enumerate(names)]
    writer = create_df(spark, schemas.ASSETS, assets * 2).write
    source = str(tmp_path / "landed")
    target = str(tmp_path / "catalog")
    writer.options(**landed.ASSET_CSV_OPTIONS).save(source, file_format)
    listings = ingest.load_asset_catalog(spark, source, target, file_format)
    assert_same_rows(listings, [("AB ", name, None, 2, len(names)) for name in names])
    assert_same_rows(spark.read.parquet(f"{target}.symbols"), [("AB ",)])


def test_csv_columns_are_resolved_from_each_file_header(spark, tmp_path):
    files = {
        "a [1].csv": '\ufeffName,Symbol,Exchange\r\n"Acme, Inc",ACM,NYSE\r\n',
        "b.csv": 'exchange,p.e,SYMBOL, name,asset_id\n,7,BB,"",b0-1f\n',
    }
    for name, text in files.items():
        (tmp_path / name).write_text(text, encoding="utf-8")
    listings = landed.read_assets(spark, str(tmp_path), "csv").select(
        "symbol", "name", "exchange"
    )
    assert_same_rows(listings, [("ACM", "Acme, Inc", "NYSE"), ("BB", "", None)])
    (tmp_path / "c.csv").write_text("Symbol,Name\nF,Ford\n")
    with pytest.raises(schemas.SchemaError, match="lacks exchange"):
        landed.read_assets(spark, str(tmp_path), "csv")


def test_modifier_words_are_normalized_validated_and_default_to_english(
    spark, tmp_path
):
    def load_words(name, text):
        (tmp_path / name).write_text(text)
        return ingest.load_modifier_words(
            spark, f"{tmp_path}/{name}.out", f"{tmp_path}/{name}"
        )

    words = load_words("tidy", "Very\tbooster\nvery\tBooster \n\nnot\tnegator\n")
    assert_same_rows(words, [("very", "booster"), ("not", "negator")])
    for name, text in {
        "unknown": "so\tstrong\n",
        "twice": "so\tbooster\nso\tnegator\n",
    }.items():
        with pytest.raises(ValueError, match="'so' must be"):
            load_words(name, text)
    defaults = dict(
        collect_rows(ingest.load_modifier_words(spark, f"{tmp_path}/english"))
    )
    assert (defaults["isn't"], defaults["barely"]) == ("negator", "dampener")


def test_malformed_catalog_fails_to_load(spark, tmp_path):
    # The record is deliberately truncated.
    (tmp_path / "assets.json").write_text('{"asset_id": 1, "symbol": "AM')
    with pytest.raises(Py4JJavaError, match="MALFORMED_RECORD"):
        ingest.load_asset_catalog(
            spark, str(tmp_path / "assets.json"), str(tmp_path / "catalog")
        )


def test_removal_words_are_trimmed_uppercased_and_ordered(spark, tmp_path):
    common_file = tmp_path / "common.txt"
    stop_file = tmp_path / "stop.txt"
    target = str(tmp_path / "words")
    common_file.write_text(
        " yolo\t\nYolo\r\n\n\xa0\nall in\nstraße\nthe", encoding="utf-8"
    )
    stop_file.write_text("the\nand\n")
    assert_same_rows(
        ingest.load_removal_words(spark, str(common_file), target, str(stop_file)),
        [
            ("STRASSE", 1, 0, 1),
            ("ALL IN", 1, 0, 2),
            ("YOLO", 2, 0, 3),
            ("AND", 0, 1, 4),
            ("THE", 1, 1, 5),
        ],
    )
    with_defaults = collect_rows(
        ingest.load_removal_words(spark, str(common_file), f"{target}-default")
    )
    assert ("DON'T", 0, 1) in [row[:3] for row in with_defaults]


def test_lexicon_round_trips_and_loads_last_non_null_valence(spark, tmp_path, caplog):
    tokens = ['"_"', "\\o/", "#1", " padded ", "cash flow", '"', "Good"]
    lines = [(n, token, 0.1 * n) for n, token in enumerate(tokens)]
    lines += [
        (20, "good", 1.0),
        (22, "good", None),
        (21, "good", 2.0),
        (23, "none", None),
    ]
    source = str(tmp_path / "lines")
    landed.write_lexicon(create_df(spark, schemas.LEXICON, lines), source)
    assert_same_rows(landed.read_lexicon(spark, source), lines)
    assert_same_rows(
        ingest.load_lexicon(spark, source, str(tmp_path / "lexicon")),
        [(token, 0.1 * n, 1) for n, token in enumerate(tokens)] + [("good", 2.0, 2)],
    )
    assert "2 lexicon lines without a valence" in caplog.text


def test_unnumbered_lexicon_lines_are_numbered_in_file_order(spark, tmp_path):
    (tmp_path / "lexicon.txt").write_text(
        "ok\t1.6\t0.6\t[1, 2]\r\n:)\t2.0\r\nok\t1.2\r\n"
    )
    lines = landed.read_unnumbered_lexicon(spark, str(tmp_path / "lexicon.txt"))
    assert_same_rows(lines, [(1, "ok", 1.6), (2, ":)", 2.0), (3, "ok", 1.2)])


def test_page_files_are_read_verbatim_with_ticker_from_file_name(spark, tmp_path):
    html = "\ufeff<p>é\r\n\r🚀</p>\n"
    tickers = {
        "1-AMC": "AMC",
        "2-BRK.B_retry_2": "BRK.B",
        "3-a-b%2Fc+": "a-b/c ",
        "4-_x": "",
    }
    (tmp_path / "crawl").mkdir()
    invalid_names = ["AMC_1", "5-bad%zz", "99999999999999999999-AMC"]
    for name in [*tickers, *invalid_names]:
        (tmp_path / "crawl" / f"{name}.html").write_bytes(html.encode())
    pages = PageTable(spark, str(tmp_path / "pages"))
    ingest.pack_page_files(str(tmp_path / "crawl"), pages)
    assert_same_rows(
        pages.read().select("page_id", "ticker", "html"),
        [(n, ticker, html) for n, ticker in enumerate(tickers.values(), start=1)],
    )
    assert pages.strays.read().count() == len(invalid_names)


def test_page_file_name_can_encode_fetch_time_and_status(spark, tmp_path):
    rows = [(-1, "A@B", at("1969-07-01 00:00:00.5"), None, "x")]
    rows += [(2, "", at("2021-07-01"), 503, "x")]
    name_col = landed.page_file_name(
        "page_id", "page_key", (col("fetched_at"), col("status"))
    )
    for (file_name,) in collect_rows(
        create_df(spark, schemas.QUOTE_PAGES, rows).select(name_col)
    ):
        (tmp_path / file_name).write_text("x")
    pages, _ = landed.read_page_files(spark, str(tmp_path))
    assert_same_rows(pages.drop("ticker"), rows)
