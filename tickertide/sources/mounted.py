"""Distributed listing and reading of small files on a file system mounted on every executor.

Spark's built-in readers first collect every file's status on the driver. A crawl has millions of
files, so this module keeps the listing distributed and accesses the files only from tasks.
"""

from __future__ import annotations

import math
import os
import sys
from collections.abc import Iterator

from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, timestamp_millis, udf

SCHEME = "file:"

_BYTES_PER_TASK = 64 << 20
# Estimated cost of opening a file, as the number of bytes that could be read in the same time.
_FILE_OPEN_COST_BYTES = 16 << 10


def _is_hidden(name: str) -> bool:
    """Return whether Spark's readers ignore a file or directory with this name."""
    is_marker = name.startswith("_") and "=" not in name
    return is_marker or name.startswith(".") or name.endswith("._COPYING_")


def _walk_files(path: str) -> Iterator[tuple[str]]:
    if not os.path.isdir(path):
        if not _is_hidden(os.path.basename(path)):
            yield (path,)
        return
    with os.scandir(path) as entries:
        for entry in entries:
            if not _is_hidden(entry.name):
                yield from (
                    _walk_files(entry.path) if entry.is_dir() else [(entry.path,)]
                )


def _stat_file(file: tuple[str]) -> list[tuple[str, int, int]]:
    """Return a file's metadata, skipping empty or deleted files as Spark's readers do."""
    (path,) = file
    try:
        status = os.stat(path)
    except FileNotFoundError:
        return []
    return (
        [(SCHEME + path, status.st_size, status.st_mtime_ns // 10**6)]
        if status.st_size
        else []
    )


def _read_bytes(path: str) -> bytes:
    with open(path.removeprefix(SCHEME), "rb") as file:
        return file.read()


def list_files(spark: SparkSession, roots: list[str]) -> DataFrame:
    """List ``path``, ``length`` and ``modified_at`` for files at or under the ``file:`` roots.

    Directory listing is sequential, so the paths are streamed into a shuffle to parallelize the
    stat calls across all cores.
    """
    sc = spark.sparkContext
    local_roots = [root.removeprefix(SCHEME) for root in roots]
    paths_rdd = sc.parallelize(local_roots, len(local_roots)).flatMap(_walk_files)
    paths_df = spark.createDataFrame(paths_rdd, "path string", verifySchema=False)
    statuses_rdd = paths_df.repartition(sc.defaultParallelism, "path").rdd.flatMap(
        _stat_file
    )
    schema = "path string, length long, modified_at long"
    files_df = spark.createDataFrame(statuses_rdd, schema, verifySchema=False)
    return files_df.withColumn("modified_at", timestamp_millis("modified_at"))


def with_content(files_df: DataFrame) -> DataFrame:
    """Add a ``content`` column with each file's bytes. No file is opened if it is pruned."""
    file_count, cost_bytes = files_df.agg(
        count("*"), F.sum(col("length") + _FILE_OPEN_COST_BYTES)
    ).first()
    parallelism = files_df.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(
        1, min(parallelism, file_count), math.ceil((cost_bytes or 0) / _BYTES_PER_TASK)
    )
    # Disable Arrow so a worker holds 100 files in memory per batch instead of 10,000.
    read_bytes_udf = udf(_read_bytes, "binary", useArrow=False)
    return files_df.repartition(num_partitions, "path").withColumn(
        "content", read_bytes_udf("path")
    )


# Pickle this module by value so executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
