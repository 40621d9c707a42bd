"""A merge shuffles only the posts that it changes."""

from __future__ import annotations

import pytest
from pyspark.sql.functions import col, count, count_distinct, lit

from tests.metrics import task_totals
from tests.support import (
    assert_same_rows,
    list_data_files,
    create_df,
    july,
    make_post,
    session_setting,
    stop_after,
)
from tickertide import schemas
from tickertide.operators import feed
from tickertide.operators.lookup import Lookup
from tickertide.sources.files import ProgressLog
from tickertide.sources.posts import PostTable

BROADCAST_THRESHOLD_KEY = "spark.sql.autoBroadcastJoinThreshold"


def versions(spark, *rows):
    return feed.archive_versions(create_df(spark, schemas.SUBMISSIONS, rows))


def test_insert_only_partition_keeps_existing_files_after_interrupted_merge(
    spark, tmp_path
):
    posts = PostTable(spark, f"{tmp_path}/posts")
    progress = ProgressLog(spark, f"{tmp_path}/days")
    posts.start(
        versions(
            spark, make_post(1, "2021-07-01", "a"), make_post(2, "2021-07-02", "b")
        )
    )
    files_before = list_data_files(posts, july(1))
    late_posts = (
        make_post(3, "2021-07-01", "c"),
        make_post(2, "2021-07-03", "moved"),
        make_post(4, "2021-07-03", "d"),
    )
    with stop_after(posts, "append"):
        posts.merge(versions(spark, *late_posts), progress)
    posts.merge(versions(spark, *late_posts), progress)
    assert files_before < list_data_files(posts, july(1))
    assert progress.finished() == {str(july(day)) for day in (1, 2, 3)}
    expected = [
        (1, "a", july(1)),
        (3, "c", july(1)),
        (2, "moved", july(3)),
        (4, "d", july(3)),
    ]
    assert_same_rows(posts.read().select("post_id", "title", "post_date"), expected)


def test_updates_above_broadcast_threshold_do_not_shuffle_unchanged_posts(
    spark, tmp_path
):
    num_posts = 400_000
    step = 100
    posts = PostTable(spark, f"{tmp_path}/posts")
    template_df = versions(spark, make_post(0, "2021-07-01", "old")).drop("post_id")
    archive = spark.range(num_posts).toDF("post_id").crossJoin(template_df)
    posts.start(archive)
    is_updated = col("post_id") % step == 0
    updates = archive.filter(is_updated).withColumn("title", lit("new"))
    with session_setting(spark, BROADCAST_THRESHOLD_KEY, "32k"), task_totals(
        spark, tmp_path / "log"
    ) as metrics:
        assert posts.merge(updates) == [july(1)]
    assert metrics["shuffled_rows"] < num_posts / 4
    title_counts = (
        posts.read()
        .groupBy(is_updated, "title")
        .agg(count("*"), count_distinct("post_id"))
    )
    num_new = num_posts // step
    num_old = num_posts - num_posts // step
    assert_same_rows(
        title_counts,
        [(True, "new", num_new, num_new), (False, "old", num_old, num_old)],
    )


@pytest.mark.parametrize("limit", ["-1", "64", "1k", "10m"])
def test_unmatched_rows_are_exact_regardless_of_filter_saturation(spark, limit):
    facts = create_df(spark, "id long", zip([*range(900), 1, 3, None, None]))
    lookup = Lookup.measured(
        create_df(spark, "id long", zip([*range(0, 900, 3), 3, None]))
    )
    with session_setting(spark, BROADCAST_THRESHOLD_KEY, limit):
        expected = [*(n for n in range(900) if n % 3), 1, None, None]
        assert_same_rows(lookup.unmatched(facts, "id"), zip(expected))
