from __future__ import annotations
from datetime import date, timedelta
from itertools import product

import numpy as np
import pytest

from tests.support import assert_same_rows, at, create_df, july, collect_rows, run_sql
from tickertide import schemas
from tickertide.models.forecast import forecast_next_week
from tickertide.models.tone import train_tone_model
from tickertide.plans.sql import build_statement
from tickertide.sources.landed import read_lexicon


def make_rated_headlines(*groups):
    """Build headline rows from (text, tone, day, number of copies) tuples."""
    rows = [
        (day, text, tone) for text, tone, day, copies in groups for _ in range(copies)
    ]
    return [
        (n, "AMC", day, None, text, tone) for n, (day, text, tone) in enumerate(rows)
    ]


def get_daily_mention_counts(tables):
    return {
        (s, d): n
        for s, d, n in collect_rows(
            run_sql(tables, build_statement("mentions_per_day"))
        )
    }


def test_tone_model_vocabulary_is_not_truncated(spark):
    words = list(map("".join, product("cdfgjklmpqs", repeat=5)))
    training_rows = [(n, " ".join(words[n::100]), 1) for n in range(100)]
    model = train_tone_model(
        create_df(spark, "headline_id long, headline string, tone int", training_rows)
    )
    assert len(words) > 1 << 17 and set(words) <= set(model.stages[0].vocabulary)


def test_forecast_weights_all_past_weeks_with_exponential_decay(spark):
    start_date = july(26)
    weeks_ago = {"RECENT": range(1, 5), "OLDER": [*range(1, 5), 13], "FIRST": [20]}
    history = [
        (s, 8, start_date - timedelta(weeks=n), None, None)
        for s in weeks_ago
        for n in weeks_ago[s]
    ]
    forecast_df = forecast_next_week(
        create_df(spark, schemas.DAILY_MENTIONS, history), start_date
    )
    weights = 0.5 ** (np.arange(20) / 12)
    shares = {
        s: weights[np.array(ages) - 1].sum() / weights.sum()
        for s, ages in weeks_ago.items()
    }
    assert_same_rows(
        forecast_df.filter(forecast_df.run_date == start_date).select(
            "symbol", "forecast"
        ),
        [
            (symbol, 8 * max(float(share) - 0.25, 0.0) / 0.5)
            for symbol, share in shares.items()
        ],
    )
