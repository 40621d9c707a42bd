"""Research jobs: export signals for backtesting and calibrate the scorer against human ratings."""

from __future__ import annotations

import logging
from datetime import time

from pyspark.sql import DataFrame

from tickertide.functions.valence import SCORE_DECIMALS
from tickertide.jobs.ingest import load_lexicon, load_modifier_words
from tickertide.jobs.sentiment import scorer_for
from tickertide.operators import trading
from tickertide.operators.calibration import TONES, evaluate_cutoffs
from tickertide.operators.posts import DEFAULT_COMMUNITY
from tickertide.sources.files import write_and_read
from tickertide.sources.stored import SignalTable
from tickertide.sources.tables import MENTION_INPUTS, InputTables

log = logging.getLogger(__name__)


def export_signals(
    inputs: InputTables,
    target: SignalTable,
    time_zone: str = trading.NEW_YORK_TIMEZONE,
    closing_time: time = trading.NEW_YORK_CLOSE,
    community: str = DEFAULT_COMMUNITY,
) -> None:
    """Write forum and news signals per stock and trading day for backtesting.

    Posts and headlines are assigned to the first market close after they became available, so a
    day's row has no look-ahead bias and late-arriving data never changes it.
    """
    inputs.check(*MENTION_INPUTS, "headlines", "lexicon", "modifier_words")
    market = trading.Market(time_zone, closing_time)
    forum_df = trading.compute_forum_signals(
        inputs.posts(community), inputs.matcher(), market
    )
    news_df = trading.compute_news_signals(
        inputs.spread("headlines"), inputs.scorer(), market
    )
    target.replace(trading.combine_signals(forum_df, news_df))


def calibrate_scorer(
    inputs: InputTables,
    lexicon: str,
    target: str,
    modifier_words: str | None = None,
    unnumbered: bool = False,
    full_rules: bool = False,
) -> DataFrame:
    """Evaluate a lexicon file and a modifier file against the rated headlines in ``inputs``.

    Logs the neutral-band cutoff with the highest accuracy. Writes both loaded word tables and
    ``calibration.parquet``, which holds the metrics for every cutoff, to the new directory
    ``target``. Returns the calibration table.
    """
    inputs.check("headlines")
    word_tables = InputTables(inputs.spark, target)
    load_lexicon(inputs.spark, lexicon, word_tables.path("lexicon"), unnumbered)
    load_modifier_words(
        inputs.spark, word_tables.path("modifier_words"), modifier_words
    )
    metrics_df = evaluate_cutoffs(
        inputs.spread("headlines"), scorer_for(word_tables, full_rules)
    )
    metrics_df = write_and_read(metrics_df, word_tables.path("calibration"))
    if best := metrics_df.filter("is_best").first():
        rated_count = sum(best[f"called_{name}"] for name in TONES)
        cutoff = best.cutoff / 10**SCORE_DECIMALS
        accuracy_pct = 100 * best.right_count / rated_count
        log.info(
            "the best cutoff is %.4f, with %.1f%% of %d calls right",
            cutoff,
            accuracy_pct,
            rated_count,
        )
    else:
        log.warning("no headline is rated")
    return metrics_df
