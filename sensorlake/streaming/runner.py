"""Shared plumbing for the streaming jobs: sources, sinks and bounded runs."""

from __future__ import annotations

import os
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from sensorlake.sources import store, streams
from sensorlake.session import store_dir, use_utc


# Process what is there, then stop.
TO_END = {"availableNow": True}


def log_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The message log of ``source`` as a stream, read with its declared schema.

    The log is ``<source>/wire_messages.parquet``: either one file or a folder
    that grows by new part files.  New files are picked up as they arrive;
    each file is read once, which the checkpoint records.
    """
    use_utc(spark)
    log = os.path.join(source, "wire_messages.parquet")
    if store.is_folder(spark, log):
        return streams.message_log(spark, log, max_files_per_trigger=max_files_per_trigger)
    return streams.message_log(spark, source, "wire_messages.parquet", max_files_per_trigger)


def job_dir(spark: SparkSession, source: str, job: str, *parts: str) -> str:
    """Folder of a streaming job's output and checkpoints, stable across restarts."""
    return store_dir(spark, source, "streams", job, *parts)


def file_sink(
    df: DataFrame,
    path: str,
    checkpoint: str,
    partition_by: Sequence[str] = (),
    output_mode: str = "append",
    name: str | None = None,
    trigger: dict | None = None,
    cluster: bool = False,
) -> StreamingQuery:
    """Start an exactly-once parquet sink; the sink's log makes replays harmless.

    ``trigger`` holds the arguments of Spark's ``trigger``, such as
    ``{"processingTime": "1 minute"}`` for a live job; by default the query
    stops once it has processed what is there.

    With ``cluster`` rows are shuffled by the partition columns first, so each
    output folder is written by one task.  That suits small aggregated
    outputs only: for row-level outputs it would send a whole partition (a
    day of the log) to one task, so they are written by the tasks they
    arrive in.
    """
    if cluster and partition_by:
        df = df.repartition(*partition_by)
    writer = (
        df.writeStream.format("parquet")
        .option("path", path)
        .option("checkpointLocation", checkpoint)
        .outputMode(output_mode)
    )
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if name:
        writer = writer.queryName(name)
    return writer.trigger(**(trigger or TO_END)).start()


def run_to_end(*queries: StreamingQuery) -> list[dict]:
    """Wait for bounded runs to finish; return the progress of every batch run."""
    progress: list[dict] = []
    for q in queries:
        q.awaitTermination()
        progress.extend(q.recentProgress)
    return progress


def ensure_table(spark: SparkSession, path: str, schema) -> str:
    """Create an empty parquet table at ``path`` if none exists, so a stream can watch it."""
    if not store.exists(spark, path):
        spark.createDataFrame([], schema).write.mode("append").parquet(path)
    return path


@contextmanager
def adaptive(spark: SparkSession) -> Iterator[None]:
    """Plan batch work inside a stream adaptively.

    Streams run without adaptive execution for the sake of their state; the
    tables a batch writes have none.
    """
    before = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "true")
    try:
        yield
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", before)
