"""Tests for the physical plan properties that let the queries scale to large inputs."""

from __future__ import annotations

import re

import pytest

from tests.support import make_inputs, collect_rows, run_queries_concurrently
from tickertide.cli import QUERIES
from tickertide.operators import pages
from tickertide.plans import mentions, news, sentiment
from tickertide.sources.tables import InputTables


@pytest.fixture
def plan_of(spark, tables, capsys):
    def explain(query, mode="formatted"):
        query(spark, tables).explain(mode)
        return capsys.readouterr().out

    return explain


@pytest.fixture(scope="module")
def results_without_rows(spark, tmp_path_factory):
    empty_lookups = dict.fromkeys(
        ["assets", "common_words", "stop_words", "lexicon", "modifier_words"], ()
    )
    input_dir = make_inputs(
        spark, tmp_path_factory.mktemp("empty"), **empty_lookups
    ).folder
    return run_queries_concurrently(spark, input_dir, QUERIES)


@pytest.mark.parametrize("query", QUERIES, ids=lambda query: query.__name__)
def test_empty_input_returns_empty_result(results_without_rows, query):
    assert collect_rows(results_without_rows[query].result()) == []


def test_subreddit_and_time_filters_are_pushed_down(plan_of):
    [pushed_filters] = re.findall("PushedFilters: .*", plan_of(mentions.recent_posts))
    assert (
        "EqualTo(subreddit" in pushed_filters
        and "GreaterThan(created_at" in pushed_filters
    )


def test_titles_are_cleaned_once_in_the_jvm_and_never_shuffled(plan_of):
    plan = plan_of(mentions.post_mentions)
    assert plan.count("regexp_replace(") == 1 and "Python" not in plan
    assert "BroadcastHashJoin" in plan and "author" not in plan
    shuffle_inputs = re.findall(r"\) Exchange\nInput .*", plan)
    assert shuffle_inputs and not any("title" in columns for columns in shuffle_inputs)


@pytest.mark.parametrize("query", [mentions.post_mentions, sentiment.headline_scores])
def test_nothing_above_threshold_is_broadcast(plan_of, no_broadcasts, query):
    assert "Broadcast" not in plan_of(query)


def test_headlines_are_tokenized_once_and_tokens_never_shuffled(plan_of):
    plan = plan_of(sentiment.headline_scores)
    assert plan.count("regexp_extract_all(") == 1 and "Python" not in plan
    [shuffle_input] = re.findall(r"\) Exchange\nInput .*headline_id.*", plan)
    assert "token" not in shuffle_input


@pytest.mark.parametrize("query", [news.dated_headlines, news.page_coverage])
def test_pages_are_parsed_once(plan_of, query):
    assert plan_of(query, "simple").count("ArrowEvalPython") == 1


def test_posts_are_deduplicated_without_sorting(plan_of):
    assert "Sort" not in plan_of(mentions.post_mentions)


def test_dates_are_forward_filled_without_a_shuffle(plan_of):
    after_parsing = plan_of(news.dated_headlines, "simple").split("ArrowEvalPython")[0]
    assert not re.search("Exchange|Sort|Window", after_parsing)


def test_earliest_selected_fetch_time_is_pushed_down_to_page_scan(plan_of):
    def query_latest_pages(spark, input_dir):
        inputs = InputTables(spark, input_dir)
        tickers = pages.tracked_tickers(inputs["mention_history"])
        return pages.get_latest_pages(inputs["quote_pages"], tickers)

    assert re.search(
        r"PushedFilters: .*GreaterThanOrEqual\(fetched_at", plan_of(query_latest_pages)
    )
