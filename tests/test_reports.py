from __future__ import annotations

from collections import defaultdict
from datetime import date, timedelta
from statistics import fmean

import pytest

from tests import brute_force
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    at,
    july,
    make_post,
    read_rows,
    run_sql,
)
from tickertide.plans import forum, history
from tickertide.plans.sentiment import forum_sentiment_vs_news
from tickertide.plans.sql import build_statement

HISTORY = [
    ("GME", 3, july(23), "100% Games", "NYSE"),
    ("AMC", 1, july(23), None, "NYSE"),
    ("AMC", 1, july(23), None, "NYSE"),
    ("AMC", 2, july(24), "", "NYSE"),
    ("F", 1, july(24), "Cars", None),
    ("BB", 9, july(22), "Phones", "NYSE"),
]


@pytest.fixture
def folder(inputs_with):
    return inputs_with(
        mention_history=HISTORY, sentiment_history=[("AMC", july(1), 0.0)]
    ).folder


def test_exponentially_weighted_mean_is_stable_over_a_century(spark, inputs_with):
    days = [
        date(1930, 1, 1) + timedelta(days=37 * n)
        for n in range(1_000)
        if not 400 < n < 450
    ]
    rows = [("AMC", day, day.toordinal() % 11 / 10 - 0.5) for day in days]
    folder = inputs_with(sentiment_history=rows).folder
    result = history.rolling_sentiment(spark, folder)
    assert_matches_sql(result, folder, build_statement("rolling_sentiment"))


def test_correlation_is_null_for_constant_series(spark, inputs_with):
    folder = inputs_with(
        mention_history=[("AMC", day, july(day), None, None) for day in range(1, 11)],
        sentiment_history=[("AMC", july(day), 0.1) for day in range(1, 11)],
    ).folder
    assert_same_rows(
        history.mention_sentiment_lead_lag(spark, folder), [("AMC", 0, 10, None)]
    )


def test_median_gap_handles_hour_and_day_boundaries_ties_and_fractional_seconds(
    spark, inputs_with
):
    times = [
        "01 10:59:59.5",
        "01 11:00:00",
        "01 11:00:00",
        "01 11:00:02",
        "03 11:00:02",
    ]
    posts = [
        make_post(n, f"2021-07-{time}", "BB AMC") for n, time in enumerate(times)
    ] * 2
    posts += [
        make_post(8, "2021-07-01", None, "bob"),
        make_post(9, "2021-07-01", "GME", None),
    ]
    assert_same_rows(
        forum.author_activity(spark, inputs_with(submissions=posts).folder),
        [("ann", 5, 2, 10, 2, "AMC", 1.25), ("bob", 1, 1, 0, 0, None, None)],
    )


def test_headline_windows_include_start_and_exclude_end(spark, inputs_with):
    midnight = at("2021-07-02")
    offsets = [-3600.5, -3600, -0.5, 0, 1, 3599.5, 3600]
    posts = [
        make_post(n, midnight + timedelta(seconds=s), "AMC AMC")
        for n, s in enumerate(offsets)
    ]
    folder = inputs_with(
        submissions=posts,
        headlines=[
            (n, t, july(2), "12:00AM", None, None) for n, t in enumerate(["AMC", "amc"])
        ],
    ).folder
    assert_same_rows(
        forum.posts_around_headlines(spark, folder),
        [(0, "AMC", midnight, 2, 3), (1, "amc", midnight, 0, 0)],
    )


def test_forum_sentiment_vs_news_matches_brute_force(spark, tables):
    scorer = brute_force.Scorer(tables)
    scores = defaultdict(list)
    titles = {
        post_id: title for post_id, _, _, title, *_ in read_rows(tables, "submissions")
    }
    for row in run_sql(tables, build_statement("mentions")).to_pylist():
        scores[row["symbol"], row["post_date"]].append(
            scorer.score(titles[row["post_id"]])
        )
    archive = run_sql(tables, build_statement("archive_daily_sentiment")).to_pylist()
    news_scores = {
        (row["ticker"], row["news_date"]): row["compound"] for row in archive
    }
    expected = []
    for key, values in scores.items():
        counts = len(values), sum(v > 0 for v in values), sum(v < 0 for v in values)
        score_diff = fmean(values) - news_scores[key] if key in news_scores else None
        expected.append(
            (*key, *counts, fmean(values), news_scores.get(key), score_diff)
        )
    assert_same_rows(forum_sentiment_vs_news(spark, tables), expected)
