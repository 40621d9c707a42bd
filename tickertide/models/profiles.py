"""Clustering of stocks by the day-of-week distribution of their mentions."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, get, lit, when

from tickertide.operators.mentions import total_mentions
from tickertide.operators.trends import DAYS_PER_WEEK, mentions_per_day
from tickertide.workspace import materialize

NUM_PROFILES = 4
MIN_MENTIONS = 50

_SEED = 7
_MAX_ITERATIONS = 50


def weekday_shares(
    daily_mentions: DataFrame, min_mentions: int = MIN_MENTIONS
) -> DataFrame:
    """Compute Monday-to-Sunday mention shares for each symbol with at least ``min_mentions``."""
    count = col("mention_count")
    shares = [
        F.sum(when(F.weekday("run_date") == weekday, count).otherwise(0)) / F.sum(count)
        for weekday in range(DAYS_PER_WEEK)
    ]
    return (
        mentions_per_day(daily_mentions)
        .groupBy("symbol")
        .agg(total_mentions(), array(*shares).alias("weekday_shares"))
        .filter(count >= min_mentions)
    )


def with_profiles(shares: DataFrame, num_profiles: int = NUM_PROFILES) -> DataFrame:
    """Add ``profile``, the symbol's k-means cluster based on its ``weekday_shares``."""
    shares = materialize(shares)
    # Spark's k-means fails if asked for more clusters than there are distinct points.
    num_clusters = (
        shares.select("weekday_shares").distinct().limit(num_profiles).count()
    )
    if num_clusters < 2:
        return shares.withColumn("profile", lit(0))
    points = shares.withColumn("features", array_to_vector(col("weekday_shares")))
    kmeans = KMeans(
        predictionCol="profile", k=num_clusters, seed=_SEED, maxIter=_MAX_ITERATIONS
    )
    return kmeans.fit(points).transform(points).drop("features")


def summarise_profiles(clustered: DataFrame) -> DataFrame:
    """Return the symbol count and mean weekday shares for each profile."""
    means = [avg(get("weekday_shares", weekday)) for weekday in range(DAYS_PER_WEEK)]
    return clustered.groupBy("profile").agg(
        F.count("*").alias("symbol_count"), array(*means).alias("mean_shares")
    )
