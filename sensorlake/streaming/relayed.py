"""Hourly statistics of relayed lines that stay correct however late a line comes.

A watermark would have to drop lines behind it.  This job keeps none: every
batch stores its own maximum, minimum, sum and count per sensor and hour, and
the points of an hour are made from the parts of all batches.  A line that
comes after its hour was stored adds a part, and the hour's points are
replaced.

A batch writes three tables in the job's folder, each replaced as a whole
where the batch is run again, so a restart loses and repeats nothing:

* ``lines``: every judged line, by ``batch`` and ``outcome``; the partitions
  ``outcome=rejected`` keep the text and reason of rejected ones;
* ``parts``: the statistics of each batch, by day and batch;
* ``points``: the points that dashboards read, by collection and day.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from sensorlake import config
from sensorlake.functions import timecols
from sensorlake.operators import aggregate, decode, relay
from sensorlake.session import checkpoint_root, use_utc
from sensorlake.sources import store, streams, tables
from sensorlake.streaming import ontime, runner

HOUR = ("sender_no", "sensor_type", "window_start")
LINES = T.StructType(
    [
        T.StructField("log_offset", T.LongType()),
        T.StructField("feed", T.StringType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("body", T.StringType()),
        T.StructField("reject_reason", T.StringType()),
        T.StructField("sender_no", T.IntegerType()),
        T.StructField("sensor_type", T.StringType()),
        T.StructField("value", T.DoubleType()),
        T.StructField("created_timestamp", T.TimestampType()),
        T.StructField("batch", T.LongType()),
        T.StructField("outcome", T.StringType()),
    ]
)
PARTS = T.StructType(
    [
        T.StructField("sender_no", T.IntegerType()),
        T.StructField("sensor_type", T.StringType()),
        T.StructField("window_start", T.TimestampType()),
        T.StructField("max_value", T.DoubleType()),
        T.StructField("min_value", T.DoubleType()),
        T.StructField("sum_value", T.DoubleType()),
        T.StructField("n", T.LongType()),
        T.StructField("date", T.DateType()),
        T.StructField("batch", T.LongType()),
    ]
)


def store_batch(messages: DataFrame, feed_config: DataFrame, folder: str, batch: int) -> None:
    """Take one batch of on-time messages into the tables of ``folder``.

    Storing a batch again under the same number changes nothing.
    """
    spark = messages.sparkSession
    judged = decode.judge_messages(messages, feed_config)
    rejected = F.col("reject_reason").isNotNull()
    judged = judged.withColumns(
        {
            "body": F.when(rejected, F.col("body")),
            "outcome": F.when(rejected, F.lit("rejected")).otherwise(F.lit("valid")),
            "batch": F.lit(batch).cast("long"),
        }
    )
    store.replace_partitions(judged.select(*LINES.fieldNames()), f"{folder}/lines", ["batch", "outcome"])
    lines = store.read(spark, f"{folder}/lines", LINES).where((F.col("batch") == batch) & (F.col("outcome") == "valid"))
    parts = aggregate.window_stats(lines).withColumns({"date": timecols.utc_day(F.col("window_start")), "batch": F.lit(batch).cast("long")})
    store.replace_partitions(parts.select(*PARTS.fieldNames()), f"{folder}/parts", ["date", "batch"])

    parts = store.read(spark, f"{folder}/parts", PARTS)
    changed = parts.where(F.col("batch") == batch).select(*HOUR, "date")
    hours = parts.join(changed, [*HOUR, "date"], "left_semi").groupBy(*HOUR)
    hours = hours.agg(
        F.max("max_value").alias("max_value"), F.min("min_value").alias("min_value"), F.sum("sum_value").alias("sum_value"), F.sum("n").alias("n")
    )
    points = ontime.dated_points(aggregate.with_avg(hours)).checkpoint()
    store.merge(points, f"{folder}/points", ["collection", "date"], ontime.POINT_KEY, ontime.POINTS)


def start_relayed(messages: DataFrame, feed_config: DataFrame, folder: str, trigger: dict | None = None) -> StreamingQuery:
    """Start the job on any stream of on-time messages; return the query's handle.

    Several feeds of lines are read at once as one union of their streams (see
    ``sources.streams.relay_lines``).  ``trigger`` holds the arguments of
    Spark's ``trigger``, such as ``{"processingTime": "1 hour"}`` to run until
    stopped; by default the query ends with what is there.
    """
    checkpoint_root(messages.sparkSession)

    def write(batch: DataFrame, number: int) -> None:
        with runner.adaptive(batch.sparkSession):
            if not batch.isEmpty():
                store_batch(batch, feed_config, folder, number)

    writer = messages.writeStream.foreachBatch(write).option("checkpointLocation", f"{folder}/_checkpoint")
    return writer.trigger(**(trigger or runner.TO_END)).start()


def rejected_lines(spark: SparkSession, folder: str) -> DataFrame:
    """The lines of a job's folder that were set aside, with their reasons."""
    lines = store.read(spark, f"{folder}/lines", LINES)
    return lines.where(F.col("outcome") == "rejected").select("log_offset", "feed", "received_at", "body", "reject_reason")


def relayed_hourly_job(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Run the job over the relayed frames of ``source`` that it has not seen; return the stored points."""
    use_utc(spark)
    path = tables.table_path(source, "relay_frames")
    place = (path, None) if store.is_folder(spark, path) else (source, os.path.basename(path))
    frames = streams.relay_frames(spark, *place, max_files_per_trigger=max_files_per_trigger)
    folder = runner.job_dir(spark, source, "relayed")
    messages = relay.queued_messages(frames, config.ONTIME_QUEUES)
    runner.run_to_end(start_relayed(messages, tables.feed_config(spark, source), folder))
    runner.ensure_table(spark, f"{folder}/points", ontime.POINTS)
    return store.read(spark, f"{folder}/points", schema=ontime.POINTS).select("collection", "metadata", "timestamp", "value")
