from __future__ import annotations

import random
import re
import time
from collections import Counter
from datetime import date
from html import escape

import pytest
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit

from tests import brute_force
from tests.support import (
    assert_same_rows,
    at,
    create_df,
    july,
    page,
    read_rows,
    collect_rows,
)
from tickertide.functions.news import news_date, parse_published_at
from tickertide.plans import news

ROW_HTML = "<tr><td>s</td><td><a>h</a></td></tr>"
NEWS_TABLE_TAG = '<table id="news-table">'

# Synthetic HTML, some deliberately malformed, with the expected (timestamp, headline) of each row.
MARKUP_CASES = {
    "no element": (f"<table>{ROW_HTML}</table>", None),
    "similar ids": (
        f'<table data-id="news-table" id="News-Table" id="news-table">{ROW_HTML}',
        None,
    ),
    "id inside a value": (f"<table title=' id=news-table '>{ROW_HTML}", None),
    "empty element": (f"{NEWS_TABLE_TAG}</table><table>{ROW_HTML}</table>", []),
    "void element": (f'<img id="news-table"><table>{ROW_HTML}</table>', []),
    "paragraph": (f'<p id="news-table">note<table>{ROW_HTML}</table>', []),
    "first of two": (
        f"{NEWS_TABLE_TAG}{ROW_HTML}</table>{NEWS_TABLE_TAG}{ROW_HTML}{ROW_HTML}</table>",
        [("s", "h")],
    ),
    "comment": (
        f"<!-- {NEWS_TABLE_TAG}{ROW_HTML}{ROW_HTML} -->{NEWS_TABLE_TAG}{ROW_HTML}<!-- {ROW_HTML} -->",
        [("s", "h")],
    ),
    "script": (
        f"<SCRIPT>x = '{NEWS_TABLE_TAG}{ROW_HTML}{ROW_HTML}'</script >{NEWS_TABLE_TAG}{ROW_HTML}",
        [("s", "h")],
    ),
    "upper case": ("<TABLE ID = news-table><TR><TD>s</TD><TD><A>h</A>", [("s", "h")]),
    "any tag": (
        f"<div id='news-table'><div></div><table>{ROW_HTML}</table></div>{ROW_HTML}",
        [("s", "h")],
    ),
    "rows without a table": (
        f"<div id='news-table'>{ROW_HTML}</div>{ROW_HTML}",
        [("s", "h")],
    ),
    "section": (
        f'<table><tbody id="news-table">{ROW_HTML}<tbody>{ROW_HTML}</table>',
        [("s", "h")],
    ),
    "angle in a value": (
        f'{NEWS_TABLE_TAG}<tr><td>s<td><a title="a > b">h</a>',
        [("s", "h")],
    ),
    "angle in text": (
        f"{NEWS_TABLE_TAG}<tr><td>s<td><a>1 < 2 <3</a>",
        [("s", "1 < 2 <3")],
    ),
    "entities": (
        f"{NEWS_TABLE_TAG}<tr><td> s&nbsp;<td><a>&amp;lt; &#x27;</a>",
        [(" s\xa0", "&lt; '")],
    ),
    "split entity": (
        f"{NEWS_TABLE_TAG}<tr><td>s<td><a>&am<b></b>p;</a>",
        [("s", "&amp;")],
    ),
    "nested tags": (
        f"{NEWS_TABLE_TAG}<tr><td>s<td><a>a<b>b</b><!--x--><br>c</a><a>d</a>",
        [("s", "abc")],
    ),
    "no end tags": (
        f"{NEWS_TABLE_TAG}<tr><td>1<td><a>a<tr><td>2<td><a>b</table>c",
        [("1", "a"), ("2", "b")],
    ),
    "link ends link": (f"{NEWS_TABLE_TAG}<tr><td>s<td><a>h<a>more</a>", [("s", "h")]),
    "block ends link": (
        f"{NEWS_TABLE_TAG}<tr><td>s<td><div><a>h</div>wire",
        [("s", "h")],
    ),
    "stray end tag": (
        f"<div>{NEWS_TABLE_TAG}<tr><td>s</div>t</td><td><a>h</a>",
        [("st", "h")],
    ),
    "missing parts": (
        f"{NEWS_TABLE_TAG}<tr><th><a>h</a></tr><tr><td></td></tr><tr></tr><a>x</a>",
        [(None, "h"), ("", None), (None, None)],
    ),
    "nested table": (
        f"{NEWS_TABLE_TAG}<tr><td>s<table><tr><td>ad<a>x</table>t<td><a>h</a>{ROW_HTML}",
        [("sadxt", "x"), ("adx", "x"), ("s", "h")],
    ),
    "table ends table": (
        f"{NEWS_TABLE_TAG}{ROW_HTML}<table>{ROW_HTML}</table>",
        [("s", "h")],
    ),
    "cut in text": (f"{NEWS_TABLE_TAG}<tr><td>s<td><a>cut o", [("s", "cut o")]),
    "cut in a tag": (f'{NEWS_TABLE_TAG}<tr><td>s<td><a>h<b class="x>', [("s", "h")]),
    "cut after a tag": (f"{NEWS_TABLE_TAG}<tr><td>s<td><a>", [("s", "")]),
}


@pytest.fixture(scope="module")
def sample_pages(tables):
    return brute_force.load_successful_pages(tables)


def test_parse_news_date(spark):
    valid = {
        "Jul-03-21": july(3),
        "jUL-03-21": july(3),
        "2021-07-03": july(3),
        "Feb-29-20": date(2020, 2, 29),
        "Dec-31-99": date(2099, 12, 31),
    }
    invalid = "Feb-29-21 Sep-31-21 Jul-3-21 Jul-03-2021 Foo-03-21 2021-7-3 2021-13-01 0000-01-01"
    expected = valid | dict.fromkeys([*invalid.split(), "Today", "", None])
    df = create_df(spark, "text string", [(text,) for text in expected])
    assert dict(collect_rows(df.select("text", news_date(col("text"))))) == expected


def test_parse_published_at(spark):
    valid = {
        "12:00AM": "00:00",
        "12:59PM": "12:59",
        "01:05AM": "01:05",
        "11:59PM": "23:59",
    }
    expected = {
        time_12h: at(f"2021-07-03 {time_24h}") for time_12h, time_24h in valid.items()
    }
    invalid = ["00:10AM", "13:00PM", "9:05PM", "09:60PM", "09:05pm", "09:05PM\n", None]
    expected |= dict.fromkeys(invalid)
    df = create_df(spark, "clock string", [(time_12h,) for time_12h in expected])
    parsed_df = df.select("clock", parse_published_at(lit(july(3)), col("clock")))
    assert dict(collect_rows(parsed_df)) == expected


def test_dates_are_forward_filled_within_a_page_from_usable_rows_only(
    spark, inputs_with
):
    first_page = page(
        1,
        "AMC_retry",
        "2021-07-24",
        ("Jul-23-21&nbsp;09:05PM ET", "a"),
        ("08:00AM", ""),
    )
    no_link_html = (
        "<tr><td>Jul-22-21 05:00PM</td></tr><tr><td>04:00PM<td><a>c</a></table>"
    )
    second_page_rows = [
        ("07:00AM", "d"),
        (" ", "e"),
        ("Jul-20-21 x", "f"),
        ("Today 1", "g"),
        ("2", "h"),
    ]
    pages = [
        (*first_page[:-1], first_page[-1].replace("</table>", no_link_html)),
        page(2, "AMC", "2021-07-24", *second_page_rows),
        page(3, "GME", "2021-07-24", ("Jul-23-21 09:05PM", "i"), status=404),
    ]
    input_dir = inputs_with(quote_pages=pages).folder
    assert_same_rows(
        news.dated_headlines(spark, input_dir),
        [
            (1, 0, "AMC", july(23), "09:05PM", "a"),
            (1, 1, "AMC", july(23), "08:00AM", ""),
            (1, 3, "AMC", july(23), "04:00PM", "c"),
            (2, 2, "AMC", july(20), "x", "f"),
        ],
    )
    assert_same_rows(
        news.rejected_news_rows(spark, input_dir).select(
            "page_id", "row_idx", "reason"
        ),
        [
            (1, 2, "no_link"),
            (2, 0, "no_date"),
            (2, 1, "empty_stamp"),
            (2, 3, "bad_date"),
            (2, 4, "bad_date"),
        ],
    )


def test_news_rows_match_brute_force_on_sample_data(spark, tables, sample_pages):
    assert_same_rows(
        news.news_rows(spark, tables),
        [
            (p.page_id, n, p.ticker, *r)
            for p in sample_pages
            for n, r in enumerate(p.rows or [])
        ],
    )


def test_every_sample_row_is_either_dated_or_rejected(spark, tables, sample_pages):
    assert_same_rows(
        news.dated_headlines(spark, tables),
        [(p.page_id, n, p.ticker, *rest) for p in sample_pages for n, *rest in p.dated],
    )
    assert_same_rows(
        news.rejected_news_rows(spark, tables),
        [
            (p.page_id, n, p.ticker, *rest)
            for p in sample_pages
            for n, *rest in p.rejected
        ],
    )


def test_page_coverage_matches_brute_force_on_sample_data(spark, tables, sample_pages):
    fetches = Counter(
        key.split("_")[0] for _, key, *_ in read_rows(tables, "quote_pages")
    )
    successes = Counter(page.ticker for page in sample_pages)
    latest_pages = {page.ticker: page for page in sample_pages}

    def get_expected_outcome(ticker):
        if ticker not in latest_pages:
            return None, "failed" if fetches[ticker] else "not_fetched"
        page_id = latest_pages[ticker].page_id
        rows = latest_pages[ticker].rows
        if rows is None:
            return page_id, "no_table"
        return page_id, "ok" if any(None not in row for row in rows) else "no_headlines"

    tracked_tickers = {symbol for symbol, *_ in read_rows(tables, "mention_history")}
    assert_same_rows(
        news.page_coverage(spark, tables),
        [
            (t, fetches[t], fetches[t] - successes[t], *get_expected_outcome(t))
            for t in tracked_tickers
        ],
    )
