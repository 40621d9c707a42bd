"""Seven-day forecast of daily mentions per stock.

Counts have weekly seasonality with occasional spikes and outages. To be robust to both kinds of
outlier, each day's forecast is the recency-weighted interquartile mean of the same weekday in all
previous weeks.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    date_add,
    datediff,
    explode,
    floor,
    greatest,
    least,
    lit,
    pmod,
    when,
)

from tickertide.operators.trends import DAYS_PER_WEEK, mentions_per_day

HALF_LIFE_WEEKS = 12


def forecast_next_week(
    daily_mentions: DataFrame, start_date: date, half_life_weeks: int = HALF_LIFE_WEEKS
) -> DataFrame:
    """Forecast seven days for each symbol seen before ``start_date``, using all prior history.

    Weights decay exponentially, halving every ``half_life_weeks``. Each row has the ``forecast``,
    the day's ``actual_count`` and the count seven days before it, ``week_earlier``.
    """
    history = daily_mentions.filter(col("run_date") < start_date)
    earliest_date = history.agg(F.min("run_date")).first()[0] or start_date
    decay = 0.5 ** (1 / half_life_weeks)

    offset = datediff("run_date", lit(start_date))
    day = col("day")
    age = col("age")
    weight = col("weight")
    count = col("mention_count")
    num_weeks = greatest(
        floor((day + (start_date - earliest_date).days) / DAYS_PER_WEEK), lit(1)
    )
    decay_weight = when(
        age > 0, (1 - decay) * decay ** (age - 1) / (1 - decay**num_weeks)
    ).otherwise(0.0)
    # Missing weeks have a count of 0 and would sort last, so they need no zero-filled rows.
    count_desc_window = Window.partitionBy("symbol", "day").orderBy(count.desc(), "age")
    cum_weight = F.sum(weight).over(count_desc_window)
    iqr_weight = least(cum_weight, lit(0.75)) - greatest(cum_weight - weight, lit(0.25))
    through_horizon = daily_mentions.filter(
        col("run_date") < start_date + timedelta(days=DAYS_PER_WEEK)
    )
    forecasts = (
        mentions_per_day(through_horizon)
        .withColumns(
            {
                "day": pmod(offset, lit(DAYS_PER_WEEK)),
                "age": -floor(offset / DAYS_PER_WEEK),
            }
        )
        .withColumn("weight", decay_weight)
        .withColumn("weight", 2 * greatest(iqr_weight, lit(0.0)))
        .groupBy("symbol", "day")
        .agg(
            F.max(when(age == 0, count)).alias("actual_count"),
            F.sum(count * weight).alias("forecast"),
            F.max(when(age == 1, count)).alias("week_earlier"),
        )
    )
    day_offsets = explode(lit(list(range(DAYS_PER_WEEK))))
    symbol_days = history.select("symbol").distinct().withColumn("day", day_offsets)
    return (
        symbol_days.join(forecasts, ["symbol", "day"], "left")
        .fillna(0)
        .withColumn("day", date_add(lit(start_date), day))
        .withColumnRenamed("day", "run_date")
    )


def forecast_errors(forecasts: DataFrame) -> dict[str, float | None]:
    """Compute MAE and MSE for the model and for the last-week and all-zero baselines."""
    predictions = {
        "model": col("forecast"),
        "last_week": col("week_earlier"),
        "zero": lit(0),
    }
    metrics = []
    for name, prediction in predictions.items():
        error = prediction.cast("double") - col("actual_count")
        metrics.append(avg(F.abs(error)).alias(f"{name}_absolute"))
        metrics.append(avg(error * error).alias(f"{name}_squared"))
    return forecasts.agg(*metrics).first().asDict()
