"""Intermediate results, kept in the shared folder that ``spark.checkpoint.dir`` names.

Nothing is kept on an executor's own disk, so losing one costs only its running tasks.
"""

from __future__ import annotations

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import DataFrame, SparkSession

from tickertide.sources.files import temporary_folder, write_and_read

ARROW_BATCH_BYTES = 2 << 20

CHECKPOINT_DIR_CONF = "spark.checkpoint.dir"
_ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
_SCRATCH_DIR_CONF = "tickertide.scratch"
_LISTING_PARALLELISM_CONF = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@contextmanager
def setting_unless_set(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Temporarily set a session config, unless the user has already set it."""
    if spark.conf.get(name, None) is not None:
        yield
        return
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.unset(name)


def limit_listing_parallelism(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily limit file listing to one task per core instead of one per path."""
    num_cores = spark.sparkContext.defaultParallelism
    return setting_unless_set(spark, _LISTING_PARALLELISM_CONF, str(num_cores))


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Lower the Arrow batch size unless the session already configures it.

    With Spark's default, each task holds several off-heap buffers of tens of megabytes each.
    """
    if spark.conf.get(_ARROW_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_CONF, ARROW_BATCH_BYTES)


def get_shared_dir(spark: SparkSession) -> str:
    """Return the directory shared by all executors. It must be configured except in local mode."""
    sc = spark.sparkContext
    shared_dir = spark.conf.get(CHECKPOINT_DIR_CONF, None) or sc.getCheckpointDir()
    if not shared_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"set {CHECKPOINT_DIR_CONF} to a folder that all executors share"
            )
        shared_dir = tempfile.mkdtemp(prefix="tickertide-")
        atexit.register(shutil.rmtree, shared_dir, ignore_errors=True)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_dir)
    return shared_dir


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path under the shared directory."""
    parent_dir = spark.conf.get(_SCRATCH_DIR_CONF, None) or get_shared_dir(
        spark
    ).rstrip("/")
    return f"{parent_dir}/{prefix}-{uuid.uuid4().hex}"


@contextmanager
def temporary_scratch(spark: SparkSession) -> Iterator[None]:
    """Place new scratch paths under a temporary directory that is deleted when the block exits."""
    with (
        temporary_folder(spark, get_shared_dir(spark)) as scratch_dir,
        setting_unless_set(spark, _SCRATCH_DIR_CONF, scratch_dir),
    ):
        yield


def materialize(df: DataFrame) -> DataFrame:
    """Materialize ``df`` as a reliable checkpoint, for plans that read it repeatedly."""
    get_shared_dir(df.sparkSession)
    return df.checkpoint()


def materialize_as_table(df: DataFrame, path: str | None = None) -> DataFrame:
    """Materialize ``df`` as Parquet at an unused ``path``, defaulting to a new scratch directory.

    This is slower to set up than a checkpoint, but later reads prune columns and the optimizer
    sees the actual size instead of an estimate inherited from the original plan. Spark also frees
    the shuffle files as soon as the table is written, rather than at a later garbage collection.
    """
    with setting_unless_set(df.sparkSession, _SHUFFLE_CLEANUP_CONF, "true"):
        return write_and_read(df, path or new_scratch_path(df.sparkSession, "table"))
