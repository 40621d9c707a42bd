"""Collect shuffle write metrics for a block of code from the Spark event log."""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path

from pyspark.sql import SparkSession


@contextmanager
def task_totals(spark: SparkSession, folder: Path) -> Iterator[Counter]:
    """Yield a counter of the ``shuffled_rows`` and ``shuffled_bytes`` written by the block's tasks.

    The counter is only populated after the block exits.
    """
    totals = Counter()
    sc = spark.sparkContext._jsc.sc()
    jvm = spark._jvm
    conf = sc.getConf()
    for name in ("compress", "rolling.enabled"):
        conf.set(f"spark.eventLog.{name}", "false")
    folder.mkdir()
    listener_args = "test", jvm.scala.Option.empty(), jvm.java.net.URI(folder.as_uri())
    listener_class = jvm.org.apache.spark.scheduler.EventLoggingListener
    listener = listener_class(*listener_args, conf, sc.hadoopConfiguration())
    listener.start()
    sc.listenerBus().waitUntilEmpty()
    sc.addSparkListener(listener)
    try:
        yield totals
        sc.listenerBus().waitUntilEmpty(60_000)
    finally:
        sc.removeSparkListener(listener)
        listener.stop()
    with (folder / "test").open(encoding="utf-8") as event_log:
        for event in map(json.loads, event_log):
            if metrics := event.get("Task Metrics"):
                shuffle_write = metrics["Shuffle Write Metrics"]
                totals["shuffled_rows"] += shuffle_write["Shuffle Records Written"]
                totals["shuffled_bytes"] += shuffle_write["Shuffle Bytes Written"]
