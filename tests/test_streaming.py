"""Test each streaming job across runs with duplicates, out-of-order data and mid-write failures."""

from __future__ import annotations

import uuid
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.support import (
    create_arrow_table,
    assert_same_rows,
    at,
    corrupt_folder,
    list_data_files,
    july,
    make_feed_line,
    page,
    make_post,
    stop_after,
)
from tickertide import schemas
from tickertide.sources.selection import Selection
from tickertide.streaming.base import read_input_stream
from tickertide.streaming.bursts import MentionBurstJob
from tickertide.streaming.leaderboard import FeedLeaderboardJob
from tickertide.streaming.mentions import (
    DailyMentionJob,
    IncrementalMentionJob,
    TrendingSymbolJob,
)
from tickertide.streaming.reaction import PostsAfterNewsJob
from tickertide.streaming.sentiment import PageSentimentJob


@pytest.fixture
def land(spark, tmp_path: Path):
    """Return a helper that writes rows to a new file of a table and returns the table's stream."""

    def land_rows(table, *rows):
        folder = tmp_path / table
        folder.mkdir(exist_ok=True)
        if rows:
            file = folder / f"{uuid.uuid4().hex}.parquet"
            pq.write_table(create_arrow_table(schemas.INPUT_TABLES[table], rows), file)
        return read_input_stream(spark, str(folder), table)

    return land_rows


@pytest.fixture
def inputs(inputs_with):
    return inputs_with()


@pytest.fixture
def matcher(inputs):
    return inputs.matcher()


@pytest.fixture
def folder(tmp_path):
    return str(tmp_path / "stream")


def test_late_and_duplicate_posts_are_counted_exactly_once(
    spark, folder, land, inputs, matcher
):
    job = IncrementalMentionJob(spark, folder)
    first_post = make_post(1, "2021-07-20", "GME GME")
    for table in (job.increments, job.counted):
        with stop_after(table, "append_once"):
            job.run(
                land("submissions", first_post, first_post), matcher, inputs["assets"]
            )
    post_stream = land(
        "submissions",
        first_post,
        make_post(2, "2021-07-20", "GME"),
        make_post(3, "2021-07-01", "GME"),
    )
    for _ in range(2):
        job.run(post_stream, matcher, inputs["assets"])
    assert_same_rows(
        job.read().select("run_date", "mention_count"), [(july(20), 3), (july(1), 1)]
    )


def test_micro_batch_reads_only_its_own_post_partitions(
    spark, folder, land, inputs, matcher
):
    job = IncrementalMentionJob(spark, folder)
    for day in (1, 2):
        job.run(
            land("submissions", make_post(day, f"2021-07-0{day}", "GME")),
            matcher,
            inputs["assets"],
        )
        corrupt_folder(job.counted, july(day))
    assert job.read().count() == 2


def test_backlog_can_be_processed_one_file_per_micro_batch(
    spark, folder, land, inputs, matcher, tmp_path
):
    for post_id in (1, 2):
        land(
            "submissions",
            make_post(1, "2021-07-20", "GME"),
            make_post(post_id, "2021-07-20", "GME"),
        )
    job = IncrementalMentionJob(spark, folder)
    post_stream = read_input_stream(
        spark, str(tmp_path / "submissions"), "submissions", files_per_increment=1
    )
    job.run(post_stream, matcher, inputs["assets"])
    assert_same_rows(job.increments.read().select("mention_count"), [(1,), (1,)])


def test_day_is_emitted_when_any_on_time_post_advances_watermark_past_it(
    spark, folder, land, matcher
):
    job = DailyMentionJob(spark, folder)
    on_time_post = make_post(1, "2021-07-01 23:30:00", "GME", delay=3599)
    late_post = make_post(2, "2021-07-02 05:00:00", "GME", delay=3600)
    job.run(
        land(
            "submissions",
            on_time_post,
            late_post,
            make_post(3, "2021-07-02 00:59:59", "AMC"),
        ),
        matcher,
    )
    assert_same_rows(job.read(), [])
    end_of_day_post = make_post(4, "2021-07-01 23:59:59", "GME", delay=3599)
    post_stream = land(
        "submissions",
        on_time_post,
        late_post,
        end_of_day_post,
        make_post(5, "2021-07-02 01:00:00", None),
    )
    failure_points = [
        (job.closed_days, "append_once"),
        (job.open_mentions, "retire_days"),
    ]
    for table, method_name in (
        *failure_points,
        (job.open_mentions, "append"),
        (job.clocks, "move"),
    ):
        with stop_after(table, method_name):
            job.run(post_stream, matcher)
    job.run(post_stream, matcher)
    assert_same_rows(job.read(), [("GME", july(1), 2)])
    assert_same_rows(job.late_posts.read(), [late_post])
    assert_same_rows(job.open_mentions.read(), [(3, "AMC", july(2), 1)])


def test_open_day_state_is_appended_incrementally_and_expires_on_close(
    spark, folder, land, matcher, tmp_path
):
    job = DailyMentionJob(spark, folder)
    num_batches = 50
    for n in range(num_batches):
        land(
            "submissions",
            *(make_post(n * 20 + k, "2021-07-01 12:00", "GME") for k in range(21)),
        )
    post_stream = read_input_stream(
        spark, str(tmp_path / "submissions"), "submissions", files_per_increment=1
    )
    job.run(post_stream, matcher)
    file_sizes = [
        file.stat().st_size for file in Path(job.open_mentions.path).rglob("*.parquet")
    ]
    assert len(file_sizes) == num_batches and max(file_sizes) < 1.2 * min(file_sizes)
    assert len(job.clocks.finished()) == 1

    job.run(land("submissions", make_post(-1, "2021-07-02 01:00", "AMC")), matcher)
    first_partition = f"{job.open_mentions.current_path()}/run_date={july(1)}"
    assert job.open_mentions.expired_paths() == [first_partition]
    corrupt_folder(job.open_mentions, july(1))
    job.run(land("submissions", make_post(-2, "2021-07-03 01:00", None)), matcher)
    assert_same_rows(
        job.read(), [("GME", july(1), 20 * num_batches + 1), ("AMC", july(2), 1)]
    )
    corrupt_folder(job.closed_days, july(1))
    assert_same_rows(job.read(Selection(july(2))), [("AMC", july(2), 1)])


def test_future_dated_post_does_not_close_days_prematurely(
    spark, folder, land, matcher
):
    job = DailyMentionJob(spark, folder)
    future_post = make_post(2, "2021-07-09 00:00", None, delay=-653_400)
    job.run(
        land("submissions", make_post(1, "2021-07-01 10:00", "GME"), future_post),
        matcher,
    )
    titles = enumerate(["GME", "AMC", "BB"], start=1)
    job.run(
        land(
            "submissions", *(make_post(-n, f"2021-07-0{n} 12:00", t) for n, t in titles)
        ),
        matcher,
    )
    assert_same_rows(job.read(), [("GME", july(1), 2), ("AMC", july(2), 1)])
    job.finish()
    out_of_order_post = make_post(9, "2021-07-03 13:00", "BB")
    job.run(land("submissions", out_of_order_post), matcher)
    assert_same_rows(
        job.read(), [("GME", july(1), 2), ("AMC", july(2), 1), ("BB", july(3), 1)]
    )
    assert_same_rows(job.late_posts.read(), [out_of_order_post])
    assert_same_rows(job.open_mentions.read(), [])


@pytest.mark.parametrize(
    ("kind", "rows_per_group"), [(TrendingSymbolJob, 4), (MentionBurstJob, 1)]
)
def test_out_of_order_file_is_counted_without_reading_other_partitions(
    spark, folder, land, matcher, kind, rows_per_group
):
    job = kind(spark, folder)
    job.run(
        land(
            "submissions", *(make_post(n, "2021-07-09 12:00", "BB") for n in (1, 2, 3))
        ),
        matcher,
    )
    corrupt_folder(job.mentions, "2021-07-09")
    job.run(
        land(
            "submissions", *(make_post(n, "1969-12-31 00:10", "BB") for n in (4, 5, 6))
        ),
        matcher,
    )
    assert_same_rows(
        job.read().select("symbol", "post_count"), [("BB", 3)] * 2 * rows_per_group
    )


def test_windows_accumulate_across_runs_despite_future_dated_posts(
    spark, folder, land, matcher
):
    job = TrendingSymbolJob(spark, folder)
    initial_posts = [
        make_post(1, "2021-07-01 10:00", "GME GME"),
        make_post(2, "2021-07-01 10:30", "GME"),
    ]
    future_posts = [
        make_post(n, "2021-07-09 00:00", "BB", delay=-653_400) for n in (7, 8, 9)
    ]
    job.run(land("submissions", *initial_posts, *future_posts), matcher)
    delayed_posts = [
        make_post(n, "2021-07-01 10:20", "GME", delay=delay)
        for n, delay in ((3, 900), (4, 3600))
    ]
    post_stream = land("submissions", initial_posts[1], *delayed_posts)
    with stop_after(job.mentions, "append"):
        job.run(post_stream, matcher)
    job.run(post_stream, matcher)
    window_starts = ["08 23:15", "08 23:30", "08 23:45", "09 00:00"]
    assert_same_rows(
        job.read(),
        [(at(f"2021-07-01 {start}"), "GME", 3, 4) for start in ("09:45", "10:00")]
        + [(at(f"2021-07-{start}"), "BB", 3, 3) for start in window_starts],
    )


def test_out_of_order_post_merges_two_bursts(spark, folder, land, matcher):
    job = MentionBurstJob(spark, folder)
    separate_posts = [
        make_post(1, "2021-07-01 23:30", "GME"),
        make_post(2, "2021-07-02 00:30", "GME GME"),
    ]
    job.run(land("submissions", *separate_posts), matcher)
    assert_same_rows(job.read(), [])
    bridging_post = make_post(3, "2021-07-02 00:00", "GME", delay=2400)
    beyond_gap_post = make_post(4, "2021-07-02 01:00:00.001", "GME")
    next_day_posts = [make_post(n, "2021-07-03", "GME") for n in (5, 6, 7)]
    post_stream = land(
        "submissions",
        separate_posts[1],
        bridging_post,
        beyond_gap_post,
        *next_day_posts,
    )
    for table, method_name in (
        (job.mentions, "append"),
        (job.bursts, "_overwrite_folders"),
    ):
        with stop_after(table, method_name):
            job.run(post_stream, matcher)
    job.run(post_stream, matcher)
    closed_burst = ("GME", at("2021-07-01 23:30"), at("2021-07-02 00:30"), 3, 4)
    open_burst = ("GME", at("2021-07-03"), at("2021-07-03"), 3, 3)
    assert_same_rows(job.read(), [closed_burst, open_burst])


def test_newer_versions_retract_mentions_and_stale_versions_do_not(
    spark, folder, land, matcher
):
    job = FeedLeaderboardJob(spark, folder)
    day = "2021-07-01"
    titles = {1: "GME GME BB", 2: "GME", 3: "AMC"}
    initial_lines = [
        make_feed_line(n, "2021-07-03", make_post(n, day, title))
        for n, title in titles.items()
    ]
    job.run(land("post_feed", *initial_lines), matcher)
    assert_same_rows(job.read(), [("GME", 3, 2), ("BB", 1, 1), ("AMC", 1, 1)])
    feed_stream = land(
        "post_feed",
        make_feed_line(4, "2021-07-04", make_post(1, day, "[removed]")),
        make_feed_line(5, "2021-07-02", make_post(2, day, "TSLA")),
        make_feed_line(6, "2021-07-03", make_post(3, day, "AMC", community="stocks")),
        (7, "posts.jsonl", at(day), "{"),
    )
    for table, method_name in ((job.versions, "append_once"), (job.totals, "replace")):
        with stop_after(table, method_name):
            job.run(feed_stream, matcher)
        job.compact()
    job.run(
        land("post_feed", make_feed_line(8, "2021-07-05", make_post(1, day, "GM GM"))),
        matcher,
    )
    assert_same_rows(job.read(), [("GME", 1, 1), ("GM", 2, 1)])
    assert_same_rows(job.quarantine.read(), [(7, "posts.jsonl", "malformed", "{")])
    job.compact()
    assert_same_rows(job.versions.read_versions().select("line_id"), [(2,), (6,), (8,)])
    corrupt_folder(job.versions, "0")
    job.run(
        land(
            "post_feed",
            make_feed_line(9, "2021-07-05", make_post(5_000_000, day, "GM")),
        ),
        matcher,
    )
    assert_same_rows(job.read(), [("GME", 1, 1), ("GM", 3, 2)])


def test_older_page_does_not_overwrite_newer_page(spark, folder, land, inputs):
    job = PageSentimentJob(spark, folder)
    scorer = inputs.scorer()
    newer_page = page(
        1, "AMC", "2021-07-24", ("Jul-23-21 09:00AM", "good"), ("08:00AM", "plain")
    )
    with stop_after(job.days, "upsert"):
        job.run(land("quote_pages", newer_page), scorer)
    older_page = page(
        2,
        "AMC_2",
        "2021-07-23",
        *((f"Jul-{day}-21 07:00AM", "bad") for day in (23, 22)),
    )
    failed_page = page(
        3, "AMC", "2021-07-25", ("Jul-23-21 09:00AM", "bad"), status=None
    )
    job.run(land("quote_pages", older_page, failed_page), scorer)
    expected = [("AMC", july(23), 1, 2, 0.2294), ("AMC", july(22), 2, 1, -0.4588)]
    assert_same_rows(job.read(), expected)
    job.compact()
    assert_same_rows(job.days.read_versions().drop("fetched_at"), expected)
    files_before = list_data_files(job.days, july(22))
    job.run(land("quote_pages", newer_page), scorer)
    job.compact()
    assert list_data_files(job.days, july(22)) == files_before


def test_stream_join_finds_all_matches_regardless_of_arrival_order(
    spark, folder, land, matcher
):
    def land_headlines(*id_time_pairs):
        return land(
            "headlines",
            *((n, "GME", july(1), time, None, None) for n, time in id_time_pairs),
        )

    job = PostsAfterNewsJob(spark, folder)
    first_post = make_post(1, "2021-07-01 10:10:30.9", "GME AMC")
    job.run(
        land("submissions", first_post),
        land_headlines((1, "09:10AM"), (2, "10:05AM"), (3, "noon")),
        matcher,
    )
    assert_same_rows(job.read(), [(1, "GME", 2, 1, 330)])
    with stop_after(job.events, "append_once"):
        job.run(land("submissions"), land_headlines((4, "09:11AM")), matcher)
    new_posts = [
        make_post(2, "2021-07-01 09:11", "GME"),
        make_post(3, "2021-07-01 11:05", "GME"),
    ]
    job.run(land("submissions", first_post, *new_posts), land_headlines(), matcher)
    corrupt_folder(job.events, july(1))
    out_of_range_posts = [
        make_post(4, "2021-06-01", "GME"),
        make_post(5, "2021-08-01", "GME"),
    ]
    job.run(land("submissions", *out_of_range_posts), land_headlines(), matcher)
    assert_same_rows(job.read(), [(1, "GME", 2, 2, 330), (2, "GME", 4, 2, 0)])
