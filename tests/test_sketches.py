from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import timedelta
from itertools import islice, product
from string import ascii_uppercase

import pytest

from tests.support import make_inputs, make_post, read_rows, collect_rows, run_sql
from tickertide.plans import forum, sentiment
from tickertide.plans.sql import build_statement


@pytest.fixture(scope="module", params=["sample", "crowded"])
def folder(request, spark, tables, tmp_path_factory):
    """Return the sample tables, or posts with too many authors and tokens for sketches to be exact."""
    if request.param == "sample":
        return tables
    rare_tokens = islice(map("".join, product(ascii_uppercase, repeat=5)), 60_000)
    days = ["2021-07-01", "2021-07-07", "2021-07-13"]
    posts = [
        make_post(
            n, days[n % 3], f"AMC {token}", f"u{n % 25_000}", delay=n * 7 % 9_000 - 50
        )
        for n, token in enumerate(rare_tokens)
    ]
    posts += [
        make_post(-n, "2021-07-01", "MOON BB", author="") for n in range(1, 300)
    ] * 2
    return make_inputs(
        spark, tmp_path_factory.mktemp("crowded"), submissions=posts
    ).folder


def get_exact_rows(folder, query_name, *columns):
    return collect_rows(run_sql(folder, build_statement(query_name)).select(columns))


def assert_quantiles(values, estimates, probabilities, rank_error):
    values = sorted(values)
    assert estimates == sorted(estimates)
    for estimate, probability in zip(estimates, probabilities, strict=True):
        min_rank = bisect_left(values, estimate) + 1
        max_rank = bisect_right(values, estimate)
        margin = rank_error * len(values) + 1
        assert min_rank <= max_rank
        assert min_rank - margin <= probability * len(values) <= max_rank + margin


def test_approx_reach_is_close_to_exact_distinct_author_count(spark, folder):
    authors = defaultdict(list)
    for symbol, day, author in get_exact_rows(
        folder, "mentions", "symbol", "post_date", "author"
    ):
        if author not in (None, "[deleted]"):
            authors[symbol, day].append(author)
    rows = collect_rows(forum.approx_rolling_reach(spark, folder))
    assert sorted(row[:3] for row in rows) == sorted(
        (*k, len(v)) for k, v in authors.items()
    )
    for symbol, day, _, daily_reach, weekly_reach in rows:
        weekly_authors = {
            a
            for n in range(7)
            for a in authors.get((symbol, day - timedelta(days=n)), [])
        }
        assert daily_reach == pytest.approx(len(set(authors[symbol, day])), rel=0.04)
        assert weekly_reach == pytest.approx(len(weekly_authors), rel=0.04)


def test_heavy_hitters_include_all_frequent_tokens_and_exclude_rare_ones(spark, folder):
    occurrences = get_exact_rows(folder, "token_occurrences", "subreddit", "token")
    counts = Counter(
        token for community, token in occurrences if community == "wallstreetbets"
    )
    listed_symbols = {symbol for _, symbol, *_ in read_rows(folder, "assets")}
    rows = collect_rows(forum.approx_heavy_tokens(spark, folder))
    total = counts.total()
    assert {row[0] for row in rows} >= {
        token for token, n in counts.items() if n >= 0.002 * total
    }
    for token, estimate, is_listed in rows:
        assert counts[token] >= 0.001 * total
        assert abs(estimate - counts[token]) <= 0.0005 * total
        assert is_listed == (token in listed_symbols)


def test_delay_quantiles_are_within_rank_error(spark, folder):
    delays = defaultdict(list)
    posts = get_exact_rows(
        folder, "posts", "subreddit", "post_date", "created_at", "retrieved_at"
    )
    for community, day, created_at, retrieved_at in posts:
        delays[community, day].append((retrieved_at - created_at).total_seconds())
    rows = collect_rows(forum.approx_arrival_delay(spark, folder))
    assert len(rows) == len(delays)
    for community, day, count, late_count, *estimates in rows:
        values = delays[community, day]
        assert (count, late_count) == (
            len(values),
            sum(value >= 3600 for value in values),
        )
        assert_quantiles(values, estimates, (0.5, 0.9, 0.99), 0.005)


def test_score_quantiles_are_within_rank_error(spark, tables):
    scores = defaultdict(list)
    for ticker, compound in get_exact_rows(
        tables, "headline_polarity_shares", "ticker", "compound"
    ):
        scores[ticker].append(compound)
    rows = collect_rows(sentiment.approx_score_quantiles(spark, tables))
    assert sorted(row[:2] for row in rows) == sorted(
        (t, len(v)) for t, v in scores.items()
    )
    for ticker, _, *estimates in rows:
        assert_quantiles(scores[ticker], estimates, (0.1, 0.5, 0.9), 0.01)
