from __future__ import annotations

from pathlib import Path
from unittest.mock import Mock

import pytest
from pyspark.sql.functions import asc, col, desc, spark_partition_id, when

from tests.support import assert_same_rows, create_df, collect_rows, session_setting
from tickertide import workspace
from tickertide.operators import ranking
from tickertide.operators.lookup import Lookup, get_broadcast_threshold

BROADCAST_THRESHOLD_KEY = "spark.sql.autoBroadcastJoinThreshold"
SKEW_THRESHOLD_KEY = "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes"
COALESCE_PARTITIONS_KEY = "spark.sql.adaptive.coalescePartitions.enabled"


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
@pytest.mark.parametrize("size", [100, 12 << 20, 1 << 40])
def test_lookup_join_matches_plain_join_at_any_size(spark, how, size):
    facts = create_df(
        spark, "key string, n long", [(k, n) for n, k in enumerate([*"aaaaabc", None])]
    )
    lookup_df = create_df(
        spark, "key string, value long", [("a", 1), ("b", 2), ("b", 3), (None, 4)]
    )
    assert_same_rows(
        Lookup(lookup_df, size).join_to(facts, "key", how),
        facts.join(lookup_df, "key", how),
    )


def max_skewed_join_partition_rows(spark, size_bytes):
    facts = spark.range(0, 80_000, 1, 16).withColumn("key", col("id") % 1)
    joined = Lookup(spark.range(100).toDF("key").distinct(), size_bytes).join_to(
        facts, "key"
    )
    with session_setting(spark, COALESCE_PARTITIONS_KEY, "false"):
        return max(
            n for _, n in collect_rows(joined.groupBy(spark_partition_id()).count())
        )


def test_salting_spreads_hot_key_across_partitions(spark, no_broadcasts):
    assert max_skewed_join_partition_rows(spark, 1 << 20) < 35_000


def test_aqe_splits_hot_key_when_lookup_is_too_large_to_replicate(spark):
    with (
        session_setting(spark, SKEW_THRESHOLD_KEY, "100"),
        session_setting(
            spark, "spark.sql.adaptive.advisoryPartitionSizeInBytes", "100"
        ),
        session_setting(spark, "spark.sql.adaptive.forceOptimizeSkewedJoin", "false"),
    ):
        assert max_skewed_join_partition_rows(spark, 1 << 40) < 10_000


def test_lookup_size_is_measured_in_bytes(spark):
    with session_setting(spark, BROADCAST_THRESHOLD_KEY, "2KB"):
        assert get_broadcast_threshold(spark) == 2_048
        assert Lookup.measured(
            create_df(spark, "key string", [("x",), (None,)] * 20)
        ).is_small
        assert not Lookup.measured(
            create_df(spark, "key string", [("x" * 3_000,)])
        ).is_small


def test_global_row_numbers_are_consecutive_across_partitions(spark):
    mostly_tied = when(col("id") % 3 == 0, col("id")).otherwise(1)
    df = spark.range(5_000).withColumn("total", mostly_tied)
    with session_setting(spark, COALESCE_PARTITIONS_KEY, "false"):
        numbered_df = ranking.with_global_row_number(df, [desc("total"), asc("id")])
    assert numbered_df.rdd.getNumPartitions() > 1
    sorted_rows = sorted(collect_rows(df), key=lambda row: (-row[1], row[0]))
    assert_same_rows(
        numbered_df, [(*row, n) for n, row in enumerate(sorted_rows, start=1)]
    )


def test_ties_get_the_same_rank(spark):
    expected = [("a", 9, 1), ("a", 9, 1), ("a", 4, 3), ("a", 1, 4), ("b", 1, 1)]
    df = create_df(spark, "week string, n long", [row[:2] for row in expected])
    assert_same_rows(ranking.with_group_rank(df, "week", "n"), expected)


def mock_cluster_session(conf):
    context = Mock(master="yarn", getCheckpointDir=lambda: None)
    return Mock(sparkContext=context, conf=conf)


def test_scratch_path_uses_configured_checkpoint_dir():
    session = mock_cluster_session({"spark.checkpoint.dir": "hdfs:///shared"})
    assert workspace.new_scratch_path(session, "x").startswith("hdfs:///shared/x-")
    session.sparkContext.setCheckpointDir.assert_called_once_with("hdfs:///shared")


def test_cluster_without_checkpoint_dir_raises():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.get_shared_dir(mock_cluster_session({}))


def test_temporary_scratch_deletes_only_its_own_tables(spark):
    existing_df = workspace.materialize_as_table(spark.range(1))
    with workspace.temporary_scratch(spark):
        scratch_path = workspace.new_scratch_path(spark, "table")
        spark.range(1).write.parquet(scratch_path)
    assert not Path(scratch_path).exists() and existing_df.count() == 1


def test_sample_is_bounded_and_independent_of_partitioning(spark):
    dfs = [spark.range(0, 5_000, 1, num_partitions) for num_partitions in (1, 7)]
    samples = [ranking.bounded_sample(df, "id", 50) for df in dfs]
    assert samples[0].count() == 50
    assert_same_rows(*samples)
