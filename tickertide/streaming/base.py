"""Shared streaming utilities: input streams, job directories and query execution."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tickertide import schemas
from tickertide.sources.stored import UpsertTable

BatchWriter = Callable[[DataFrame, str], None]


def read_input_stream(
    spark: SparkSession, folder: str, table: str, files_per_increment: int = 0
) -> DataFrame:
    """Stream Parquet files from a landing directory using an input table's schema."""
    reader = spark.readStream.schema(schemas.INPUT_TABLES[table])
    if files_per_increment:
        reader = reader.option("maxFilesPerTrigger", files_per_increment)
    return reader.parquet(folder)


def with_cached_batch(write_batch: BatchWriter) -> BatchWriter:
    """Cache each micro-batch for a ``write_batch`` function that uses it several times."""

    def write_cached_batch(batch_df: DataFrame, load_id: str) -> None:
        try:
            write_batch(batch_df.persist(), load_id)
        finally:
            batch_df.unpersist()

    return write_cached_batch


class StreamJob:
    """A streaming job that stores its checkpoints and tables under one directory.

    After a restart, Spark replays the unfinished micro-batch with the same load ID. Every write
    either deduplicates on that ID or is already idempotent.

    Job state is kept in those tables rather than in a watermarked state store. A watermark would
    drop out-of-order rows, and streaming deduplication would shuffle all duplicates of a post to
    one task.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = folder

    def compact(self) -> None:
        """Delete superseded rows from the partitions affected since the last compaction."""
        for table in vars(self).values():
            if isinstance(table, UpsertTable):
                table.compact()

    def _drain(
        self, checkpoint_name: str, stream_df: DataFrame, write_batch: BatchWriter
    ) -> None:
        """Process available data, passing each micro-batch and its load ID to ``write_batch``."""
        query = (
            stream_df.writeStream.option(
                "checkpointLocation", f"{self.folder}/progress/{checkpoint_name}"
            )
            .foreachBatch(
                lambda batch_df, batch_id: write_batch(
                    batch_df, f"increment-{batch_id:010d}"
                )
            )
            .trigger(availableNow=True)
            .start()
        )
        try:
            query.awaitTermination()
        finally:
            query.stop()
