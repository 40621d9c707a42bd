from __future__ import annotations

from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from tests.support import (
    at,
    create_df,
    july,
    page,
    make_post,
)
from tickertide import schemas
from tickertide.sources.files import ProgressLog
from tickertide.sources.stored import (
    MentionTable,
    RejectedRowTable,
    SentimentTable,
)

POSTS = [
    make_post(1, "2021-07-24 10:00:00", "GME GME to the moon"),
    make_post(1, "2021-07-24 10:00:00", "GME GME to the moon"),
    make_post(2, "2021-07-24 00:00:00", "$AMC Is up"),
    make_post(3, "2021-07-23 23:59:59", "F AND GME"),
    make_post(4, "2021-07-23 12:00:00", "YOLO ALL THE AMC"),
    make_post(5, "2021-07-23 11:00:00", "TSLA", community="stocks"),
    make_post(6, "2021-07-21 15:00:00", "TSLA calls"),
    make_post(7, "2021-07-21 09:00:00", "BB and GME"),
    make_post(8, "2021-07-21 00:00:00", "GM at midnight"),
]
MENTIONS_AFTER_MIDNIGHT = {24: "AMC GME GME", 23: "AMC F GME", 21: "BB GME TSLA"}
MENTIONS_FULL_DAYS = MENTIONS_AFTER_MIDNIGHT | {21: "BB GME TSLA GM"}

GOOD, BAD = 0.4588, -0.4588
LATEST_NEWS = [("Jul-23-21 09:00AM", "good"), ("08:00AM", "Q"), ("Today 1", "x")]
PAGES = [
    page(1, "AMC", "2021-07-23", ("Jul-22-21 09:00AM", "bad")),
    page(2, "AMC_2", "2021-07-24", *LATEST_NEWS),
    page(3, "AMC", "2021-07-25", ("Jul-23-21 09:00AM", "bad"), status=503),
    page(4, "GME", "2021-07-24", ("Jul-23-21 09:00AM", "good")),
    page(5, "GME", "2021-07-24"),
    page(6, "ZZZ", "2021-07-24", ("Jul-23-21 09:00AM", "good")),
]


def expected_mention_rows(symbols_by_day: dict[int, str]) -> list[tuple]:
    return [
        (symbol, symbols.split().count(symbol), july(day), f"{symbol} Inc", "NYSE")
        for day, symbols in symbols_by_day.items()
        for symbol in set(symbols.split())
    ]


@pytest.fixture
def inputs(inputs_with):
    return inputs_with(submissions=POSTS, quote_pages=PAGES)


@pytest.fixture
def mentions(spark, tmp_path):
    return MentionTable(spark, str(tmp_path / "mentions"))


@pytest.fixture
def sentiment(spark, tmp_path):
    table = SentimentTable(spark, str(tmp_path / "sentiment"))
    existing_rows = [("AMC", july(1), 0.5), ("AMC", july(23), 0.0)]
    table.replace(create_df(spark, schemas.DAILY_SENTIMENT, existing_rows))
    return table


@pytest.fixture
def progress(spark, tmp_path):
    return ProgressLog(spark, str(tmp_path / "progress"))


@pytest.fixture
def quarantine(spark, tmp_path):
    return RejectedRowTable(spark, str(tmp_path / "quarantine"))


def test_missing_required_column_raises_schema_error(inputs):
    pq.write_table(
        pa.table({"token": ["good"], "valence": [2.0]}), inputs.path("lexicon")
    )
    with pytest.raises(schemas.SchemaError, match="line_no is missing"):
        inputs.scorer()
