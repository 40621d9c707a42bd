"""Tests for backtest signals, scorer calibration and catalog updates."""

from __future__ import annotations

import logging
from datetime import date, time

import pytest
from pyspark.sql.functions import col

from tests.support import assert_same_rows, at, create_df, july, make_post
from tickertide import cli
from tickertide.jobs.research import calibrate_scorer, export_signals
from tickertide.operators.calibration import evaluate_cutoffs
from tickertide.operators.trading import Market
from tickertide.sources.selection import Selection
from tickertide.sources.stored import MentionTable, SignalTable

GOOD_SCORE = 0.4588


@pytest.mark.parametrize(
    ("market", "days"),
    [
        (
            Market(),
            {
                "2021-07-01 19:59:59.999999": "2021-07-01",
                "2021-07-01 20:00": "2021-07-02",
                "2021-07-02 20:00": "2021-07-05",
                "2021-07-04 12:00": "2021-07-05",
                "2021-11-05 20:30": "2021-11-08",
                "2021-11-08 20:30": "2021-11-08",
                "1969-12-31 20:59:59.5": "1969-12-31",
            },
        ),
        (
            Market("Asia/Kolkata", time(3, 30)),
            {"2021-07-01 21:59": "2021-07-02", "2021-07-01 22:00": "2021-07-05"},
        ),
    ],
)
def test_trading_day_is_date_of_next_market_close(spark, market, days):
    timestamps_df = create_df(spark, "known_at timestamp", zip(map(at, days)))
    actual_df = timestamps_df.withColumn("day", market.trading_day(col("known_at")))
    assert_same_rows(
        actual_df, [(at(text), date.fromisoformat(day)) for text, day in days.items()]
    )


def test_late_arriving_data_does_not_change_earlier_signals(
    spark, inputs_with, tmp_path
):
    authors = ("ann", "ann", "Ann", "[deleted]", None)
    posts = [
        make_post(n, "2021-07-01 12:00", "GME GME", name)
        for n, name in enumerate(authors)
    ]
    headlines = [
        (1, "GME", july(1), "07:59PM", "good", None),
        (2, "GME", None, None, "bad", None),
    ]
    target = SignalTable(spark, str(tmp_path / "signals"))
    export_signals(inputs_with(submissions=posts, headlines=headlines), target)
    first_signal = ("GME", july(1), 10, 2, 1, 0, GOOD_SCORE)
    assert_same_rows(target.read(), [first_signal])

    posts += [
        make_post(10 + n, "2021-07-01 12:00", "GME", delay=n * 86_400) for n in (7, 8)
    ]
    headlines += [(3, "GME", july(1), None, None, None)]
    folder = inputs_with(submissions=posts, headlines=headlines).folder
    options = (
        f"--inputs {folder} --target {target.path} --time-zone UTC --closing-time 20:00"
    )
    cli.main(f"job export-signals {options}".split())
    later_signals = [
        (2, 0, 0, 1, 10, 0.0),
        (8, 1, 1, 0, 10, None),
        (9, 1, 1, 0, 1, None),
    ]
    assert_same_rows(target.read(Selection(last_day=july(1))), [first_signal])
    assert_same_rows(
        target.read(Selection(july(2))),
        [("GME", july(day), *rest) for day, *rest in later_signals],
    )


def test_calibration_selects_smallest_cutoff_with_highest_accuracy(
    inputs_with, tmp_path, caplog
):
    labeled_rows = [
        ("fine", 0),
        ("fine", 0),
        ("poor", -1),
        ("poor", 0),
        ("very fine", 1),
        ("fine", 7),
    ]
    inputs = inputs_with(
        headlines=[(n, "GME", None, None, *row) for n, row in enumerate(labeled_rows)]
    )
    (tmp_path / "lexicon").write_text("fine\t1.0\npoor\t-1.1\n")
    (tmp_path / "modifiers").write_text("very\tbooster\n")
    paths = (str(tmp_path / name) for name in ("lexicon", "result", "modifiers"))
    with caplog.at_level(logging.INFO, "tickertide"):
        calibration = calibrate_scorer(inputs, *paths, unnumbered=True)
    assert_same_rows(
        calibration,
        [
            (0, 2, 0, 3, 2, (2 / 3 + 0 + 2 / 4) / 3, False),
            (2500, 2, 2, 1, 4, (2 / 3 + 4 / 5 + 1) / 3, True),
            (2732, 0, 4, 1, 4, (0 + 6 / 7 + 1) / 3, False),
            (3167, 0, 5, 0, 3, (0 + 6 / 8 + 0) / 3, False),
        ],
    )
    assert "0.2500, with 80.0% of 5 calls right" in caplog.text


def test_calibration_is_empty_for_unlabeled_headlines(inputs_with):
    inputs = inputs_with(headlines=[(1, "GME", None, None, "good", None)])
    assert_same_rows(evaluate_cutoffs(inputs["headlines"], inputs.scorer()), [])
