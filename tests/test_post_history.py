"""Point-in-time reads of posts and mention counts, unaffected by later deliveries."""

from __future__ import annotations

import random
from datetime import timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.awkward import awkward_rows
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    at,
    corrupt_folder,
    create_df,
    july,
    make_feed_line,
    make_post,
    stop_after,
)
from tickertide import cli, schemas
from tickertide.functions.dates import end_of_day, start_of_day
from tickertide.operators import feed, tokenizers
from tickertide.plans.feed import mention_vintages, point_in_time_posts
from tickertide.plans.sql import EVERY_VERSION_SQL_DIR, build_statement
from tickertide.sources.posts import PostHistory
from tickertide.sources.selection import Selection

ARCHIVE = [
    make_post(1, "2021-07-01 09:00", "GME GME"),
    make_post(2, "2021-07-01 10:00", "AMC", delay=86_400),
    make_post(3, "2021-07-01 11:00", "BB"),
]
FEED = [
    make_feed_line(
        1, "2021-07-03", make_post(1, "2021-07-01 09:00", "[removed]", "[deleted]")
    ),
    make_feed_line(
        2, "2021-07-04 08:00", make_post(3, "2021-07-01 11:00", "TSLA for an hour")
    ),
    make_feed_line(3, "2021-07-04 09:00", make_post(3, "2021-07-02 11:00", "YOLO BB")),
    make_feed_line(4, "2021-07-05", make_post(2, "2021-07-01 10:00", "AMC")),
]
VINTAGES = [
    ("GME", july(1), july(1), 2, 2),
    ("BB", july(1), july(1), 1, 1),
    ("AMC", july(1), july(2), 1, 1),
    ("GME", july(1), july(3), 0, -2),
    ("BB", july(1), july(4), 0, -1),
    ("BB", july(2), july(4), 1, 1),
]


@pytest.fixture
def history(spark, tmp_path):
    return PostHistory(spark, str(tmp_path / "post-history"))


def versions(spark, archive=(), lines=()):
    feed_df = feed.feed_versions(
        feed.decode_lines(create_df(spark, schemas.POST_FEED, lines))
    )
    return feed.archive_versions(
        create_df(spark, schemas.SUBMISSIONS, archive)
    ).unionByName(feed_df)


def replay_posts_as_of(archive, deliveries, as_of):
    """Return the posts known before ``as_of`` by replaying the archive, then the feed in order."""
    posts_by_id = {row[0]: (*row, None) for row in archive if row[-1] < as_of}
    for landed_at, line_id, row in sorted(deliveries):
        if at(landed_at) < as_of:
            first_seen = (
                min(at(landed_at), posts_by_id[row[0]][-2])
                if row[0] in posts_by_id
                else at(landed_at)
            )
            posts_by_id[row[0]] = (*row[:-1], first_seen, line_id)
    return posts_by_id.values()


@pytest.mark.parametrize("query", [point_in_time_posts, mention_vintages])
def test_query_matches_reference_sql(spark, tables, query):
    assert_matches_sql(
        query(spark, tables),
        tables,
        build_statement(query.__name__, EVERY_VERSION_SQL_DIR),
    )


@pytest.mark.parametrize("query", [point_in_time_posts, mention_vintages])
@pytest.mark.parametrize("rows", [awkward_rows, dict], ids=["awkward", "empty"])
def test_query_matches_reference_sql_on_edge_cases(
    spark, inputs_with, no_broadcasts, query, rows
):
    folder = inputs_with(**rows()).folder
    assert_matches_sql(
        query(spark, folder),
        folder,
        build_statement(query.__name__, EVERY_VERSION_SQL_DIR),
    )


def test_out_of_order_loads_match_sequential_replay(spark, history):
    rng = random.Random(7)

    def make_random_version(post_id, **kwargs):
        title = rng.choice(["GME", "AMC", "", None])
        return make_post(post_id, f"2021-07-0{rng.randint(1, 3)}", title, **kwargs)

    archive = [
        make_random_version(n, delay=rng.randrange(5) * 86_400) for n in range(20)
    ]
    deliveries = [
        (f"2021-07-0{rng.randint(2, 8)}", n, make_random_version(rng.randrange(30)))
        for n in range(120)
    ]
    lines = [
        make_feed_line(line_id, landed_at, row)
        for landed_at, line_id, row in deliveries
    ]
    for batch in (2, 0, 1):
        history.add(versions(spark, archive[batch::3] * 2, lines[batch::3]))
    assert history.add(versions(spark, archive, lines[::2])) == []
    for day in range(1, 10, 2):
        for as_of in (
            start_of_day(july(day)),
            start_of_day(july(day)) + timedelta(microseconds=1),
        ):
            assert_same_rows(
                history.posts(before=as_of),
                replay_posts_as_of(archive, deliveries, as_of),
            )
    assert_same_rows(
        history.posts(), replay_posts_as_of(archive, deliveries, end_of_day(july(9)))
    )


def test_add_and_read_prune_unrelated_partitions(spark, history):
    archive = [make_post(10**6 * day, f"2021-07-0{day}", "old") for day in (1, 2, 3)]
    history.add(versions(spark, archive))
    corrupt_folder(history, july(1))
    moved_df = versions(
        spark,
        lines=[
            make_feed_line(1, "2021-07-08", make_post(2 * 10**6, "2021-07-03", "new"))
        ],
    )
    with stop_after(history, "_overwrite_folders"):
        history.add(moved_df)
    assert history.add(moved_df) == []
    corrupt_folder(history, july(3))
    snapshot_df = history.posts(Selection(july(2), july(2)), end_of_day(july(7)))
    assert_same_rows(snapshot_df, [(*archive[1], None)])
    assert "Exchange" not in snapshot_df._jdf.queryExecution().executedPlan().toString()
    assert_same_rows(history.posts(Selection(july(2), july(2))), [])


def test_backfill_ignores_later_edits(spark, inputs_with, history, tmp_path):
    inputs = inputs_with(submissions=ARCHIVE, post_feed=FEED)

    def run_cli(command, *path_options):
        cli.main(
            [
                *command.split(),
                *(f"--{name}={tmp_path}/{name}" for name in path_options),
            ]
        )

    run_cli(f"job record-post-history --target {history.path}", "inputs", "quarantine")
    backfill_command = f"job daily-refresh --mode replace --as-of 2021-07-02 --quarantine {tmp_path}/news"
    run_cli(
        backfill_command, "inputs", "post-history", "mentions", "sentiment", "progress"
    )
    mentions_df = spark.read.parquet(f"{tmp_path}/mentions/v00001")
    assert_same_rows(
        mentions_df.select("symbol", "mention_count"),
        [("GME", 2), ("AMC", 1), ("BB", 1)],
    )
    query_command = (
        f"query post-mentions --folder {inputs.folder} --known-on 2021-07-03"
    )
    run_cli(query_command, "post-history", "save")
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/save").select("symbol"), zip(["AMC", "BB"])
    )
    with pytest.raises(ValueError, match="either a post table or a post history"):
        run_cli(query_command, "post-history", "posts")


def test_load_delivery_records_merged_versions(inputs_with, history, tmp_path):
    inputs_with()
    (tmp_path / "feed-files").mkdir()
    (tmp_path / "feed-files" / "posts.jsonl").write_text(FEED[1][-1])
    path_options = (
        "inputs posts pages mentions sentiment records feed-files post-history".split()
    )
    cli.main(
        [
            "job",
            "load-delivery",
            *(f"--{name}={tmp_path}/{name}" for name in path_options),
        ]
    )
    assert_same_rows(history.posts().select("title"), [("TSLA for an hour",)])


@pytest.mark.parametrize("pattern_words", [tokenizers.MAX_PATTERN_WORDS, 0])
def test_vintages_reflect_late_posts_removals_and_date_changes(
    spark, inputs_with, monkeypatch, pattern_words
):
    monkeypatch.setattr(tokenizers, "MAX_PATTERN_WORDS", pattern_words)
    inputs = inputs_with(submissions=ARCHIVE * 2, post_feed=FEED)
    assert_same_rows(mention_vintages(spark, inputs), VINTAGES)


def test_purged_versions_are_deleted_and_not_reingested(spark, inputs_with, history):
    all_versions_df = versions(spark, ARCHIVE, FEED)
    inputs = inputs_with().with_post_history(history)
    history.add(all_versions_df)
    assert_same_rows(
        mention_vintages(spark, inputs.before(end_of_day(july(3)))), VINTAGES[:4]
    )
    snapshots = {
        day: history.posts(before=start_of_day(july(day))).toArrow()
        for day in (4, 5, 6)
    }
    with stop_after(history, "_overwrite_folders"):
        history.forget_before(july(4))
    assert history.forget_before(july(2)) == history.add(all_versions_df) == []

    files = Path(history.path).glob("*/post_date=*/*.parquet")
    titles = {
        title
        for file in files
        for title in pq.ParquetFile(file).read()["title"].to_pylist()
    }
    assert titles == {"[removed]", "AMC", "BB", "TSLA for an hour", "YOLO BB"}
    for day, expected in snapshots.items():
        assert_same_rows(history.posts(before=start_of_day(july(day))), expected)
    with pytest.raises(ValueError, match="forgotten what was known before 2021-07-04"):
        history.posts(before=start_of_day(july(3)))
    assert_same_rows(
        mention_vintages(spark, inputs), [("AMC", july(1), july(4), 1, 1), VINTAGES[-1]]
    )
