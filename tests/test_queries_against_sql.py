"""Compare every SQL-expressible query with its reference SQL on sample and edge-case tables."""

from __future__ import annotations

import pytest

from tests.awkward import awkward_rows
from tests.support import (
    assert_matches_sql,
    make_inputs,
    run_queries_concurrently,
    session_setting,
)
from tickertide.plans import feed, forum, history, mentions, news, sentiment
from tickertide.plans.sql import build_statement

QUERIES = {
    "recent_posts": mentions.recent_posts,
    "clean_titles": mentions.clean_titles,
    "candidate_tokens": mentions.candidate_tokens,
    "post_mentions": mentions.post_mentions,
    "daily_mentions_boundary": mentions.daily_mentions_boundary,
    "day_mode_difference": mentions.day_mode_difference,
    "daily_post_volume": mentions.daily_post_volume,
    "unlisted_tokens": mentions.unlisted_tokens,
    "unmatchable_symbols": mentions.unmatchable_symbols,
    "mention_rule_comparison": mentions.mention_rule_comparison,
    "latest_feed_posts": feed.ingest_post_feed,
    "invalid_feed_lines": feed.post_feed_quarantine,
    "fetch_list": news.fetch_list,
    "syndicated_headlines": news.syndicated_headlines,
    "headline_scores": sentiment.headline_scores,
    "headline_polarity_shares": sentiment.headline_polarity_shares,
    "archive_daily_sentiment": sentiment.archive_daily_sentiment,
    "weightiest_words": sentiment.weightiest_words,
    "trading_signals": sentiment.backtest_signal_export,
    "mentions_with_sentiment": history.mentions_with_sentiment,
    "sentiment_as_of_mentions": history.sentiment_as_of_mentions,
    "mention_sentiment_lead_lag": history.mention_sentiment_lead_lag,
    "market_mood_index": history.market_mood_index,
    "rolling_sentiment": history.rolling_sentiment,
    "mention_spikes": history.mention_spikes,
    "weekly_rank_movers": history.weekly_rank_movers,
    "mention_streaks": history.mention_streaks,
    "exchange_rollup": history.exchange_rollup,
    "catalog_drift": history.catalog_drift,
    "author_concentration": forum.author_concentration,
    "author_activity": forum.author_activity,
    "community_leaderboards": forum.community_leaderboards,
    "coordinated_posting": forum.coordinated_posting,
    "posts_around_headlines": forum.posts_around_headlines,
    "symbol_co_mentions": forum.symbol_co_mentions,
    "co_mention_clusters": forum.co_mention_clusters,
}

QUERIES_WITH_LOOKUPS = [
    "day_mode_difference",
    "mention_rule_comparison",
    "headline_polarity_shares",
    "weightiest_words",
    "weekly_rank_movers",
    "posts_around_headlines",
    "co_mention_clusters",
]

QUERIES_WITH_TIMESTAMPS = [
    "recent_posts",
    "daily_post_volume",
    "posts_around_headlines",
    "trading_signals",
]


@pytest.fixture(scope="module", params=["sample", "awkward"])
def folder(request, spark, tables, tmp_path_factory):
    if request.param == "sample":
        return tables
    return make_inputs(
        spark, tmp_path_factory.mktemp("awkward"), **awkward_rows()
    ).folder


@pytest.fixture(scope="module")
def results(spark, folder):
    return run_queries_concurrently(spark, folder, QUERIES.values())


@pytest.mark.parametrize("name", QUERIES)
def test_query_matches_reference_sql(folder, results, name):
    assert_matches_sql(results[QUERIES[name]].result(), folder, build_statement(name))


@pytest.mark.parametrize("name", QUERIES_WITH_LOOKUPS)
def test_result_is_unchanged_without_broadcast_joins(
    spark, tables, no_broadcasts, name
):
    assert_matches_sql(QUERIES[name](spark, tables), tables, build_statement(name))


@pytest.mark.parametrize("name", QUERIES_WITH_TIMESTAMPS)
def test_result_does_not_depend_on_the_session_time_zone(spark, tables, name):
    with session_setting(spark, "spark.sql.session.timeZone", "Pacific/Auckland"):
        assert_matches_sql(QUERIES[name](spark, tables), tables, build_statement(name))
