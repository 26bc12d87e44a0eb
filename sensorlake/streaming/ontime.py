"""The on-time job: hourly statistics per sensor by measurement time, stored as points.

The job reads the message log itself, in the order its files arrived, so the
watermark moves with the log.  Valid on-time readings are grouped into UTC
hours of their measurement time per sender and type (areas merged) under a
watermark, and each closed hour becomes four points (Max, Min, Sum, Avg) merged
into a store partitioned by collection and date, so a repeated batch adds
nothing.  Late-lane rows never count.

A second query beside it, the audit, sets rejected messages aside with their
reason, and in the same pass notes how many on-time readings there were and how
late they were measured.

A window closes once the watermark, the latest measurement time seen minus
the delay, passes its end.  At the end of a bounded replay the job appends a
heartbeat row to a side stream that moves the watermark past the last window,
so every hour is written; readings dropped behind the watermark are reported.
"""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from sensorlake import config
from sensorlake.functions import timecols
from sensorlake.operators import aggregate, decode
from sensorlake.session import checkpoint_root, store_dir
from sensorlake.sources import store, tables
from sensorlake.streaming import ingest, runner

HEARTBEAT = T.StructType(
    [
        T.StructField("sender_no", T.IntegerType()),
        T.StructField("sensor_type", T.StringType()),
        T.StructField("value", T.DoubleType()),
        T.StructField("created_timestamp", T.TimestampType()),
    ]
)
POINTS = T.StructType(
    [
        T.StructField("metadata", T.StructType([T.StructField("sender_no", T.IntegerType()), T.StructField("type", T.StringType())])),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("value", T.DoubleType()),
        T.StructField("collection", T.StringType()),
        T.StructField("date", T.DateType()),
    ]
)


POINT_KEY = ["collection", "metadata", "timestamp"]
CLOSED = "n long, batch long"
AUDIT = "n long, latest timestamp, batch long"
REJECTED = T.StructType(
    [
        T.StructField("log_offset", T.LongType()),
        T.StructField("feed", T.StringType()),
        T.StructField("routing_key", T.StringType()),
        T.StructField("body", T.StringType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("reject_reason", T.StringType()),
        T.StructField("batch", T.LongType()),
    ]
)


def dated_points(hours: DataFrame) -> DataFrame:
    """Points of hourly statistics, with the UTC day that their hour starts on."""
    points = aggregate.to_points(hours)
    return points.withColumn("date", timecols.utc_day(timecols.add_seconds(F.col("timestamp"), -3600)))


def _store_hours(readings: DataFrame, points: str, closed: str, checkpoint: str, delay: str, trigger: dict | None) -> StreamingQuery:
    """Start storing each hour once the watermark closes it; readings per batch are counted in ``closed``.

    The filter on ``n`` runs on the aggregate, so heartbeat rows (null value)
    still reach the watermark but never form a point.
    """
    hours = aggregate.streaming_window_stats(readings.withWatermark("created_timestamp", delay)).where(F.col("n") > 0)

    def write(batch: DataFrame, batch_id: int) -> None:
        batch = batch.checkpoint()
        n = batch.agg(F.sum("n")).first()[0]
        if n is None:
            return
        with runner.adaptive(batch.sparkSession):
            store.merge(dated_points(batch), points, ["collection", "date"], POINT_KEY, POINTS)
            store.replace_partitions(batch.sparkSession.createDataFrame([(n, batch_id)], CLOSED), closed, ["batch"])

    writer = hours.writeStream.foreachBatch(write).outputMode("append").option("checkpointLocation", checkpoint)
    return writer.trigger(**(trigger or runner.TO_END)).start()


def start_audit(messages: DataFrame, feed_config: DataFrame, folder: str, trigger: dict | None = None) -> StreamingQuery:
    """Start setting the rejected messages of a stream aside; return the query's handle.

    They go to ``folder/rejected``, and each batch's number and latest
    measurement of valid on-time readings to ``folder/audit``.  A repeated batch
    replaces what it wrote.
    """
    checkpoint_root(messages.sparkSession)

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        seen = Observation()
        ontime = F.col("lane") == "ontime"
        counted = [F.count(F.when(ontime, 1)).alias("n"), F.max(F.when(ontime, F.unix_micros("created_timestamp"))).alias("latest")]
        judged = decode.judge_messages(batch, feed_config).observe(seen, *counted)
        rejected = decode.rejected(judged).withColumn("batch", F.lit(batch_id).cast("long"))
        rejected.select(*REJECTED.fieldNames()).write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("batch").parquet(f"{folder}/rejected")
        row = spark.createDataFrame([(seen.get["n"], seen.get["latest"], batch_id)], "n long, latest long, batch long")
        store.replace_partitions(row.withColumn("latest", F.timestamp_micros("latest")), f"{folder}/audit", ["batch"])

    writer = messages.writeStream.foreachBatch(write).option("checkpointLocation", f"{folder}/_audit")
    return writer.trigger(**(trigger or runner.TO_END)).start()


def quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """The messages that the audit writing to ``folder`` set aside, with their reasons."""
    if not store.exists(spark, f"{folder}/rejected"):
        return spark.createDataFrame([], REJECTED).drop("batch")
    return store.read(spark, f"{folder}/rejected", REJECTED).drop("batch")


def start_ontime(
    messages: DataFrame,
    feed_config: DataFrame,
    folder: str,
    delay: str = config.ONTIME_WATERMARK,
    trigger: dict | None = None,
    on_error: str = "reject",
) -> StreamingQuery:
    """Start the on-time job on any stream of wire messages; return the query's handle.

    Points go to ``folder/points``.  ``trigger`` holds the arguments of Spark's
    ``trigger``, such as ``{"processingTime": "1 minute"}`` to run until
    stopped; by default the query ends with what is there.  The message source
    sets how much a trigger reads.  Rejected messages are skipped or, with
    ``on_error="fail"``, stop the query.
    """
    checkpoint_root(messages.sparkSession)
    readings = _ontime(messages, feed_config, on_error)
    return _store_hours(readings, f"{folder}/points", f"{folder}/closed", f"{folder}/_checkpoint", delay, trigger)


def _ontime(messages: DataFrame, feed_config: DataFrame, on_error: str = "reject") -> DataFrame:
    """Valid on-time readings; other lanes' messages are never decoded."""
    keyed = messages.where(F.col("routing_key").isin(decode.lane_keys("ontime")))
    return decode.valid(decode.judge_messages(keyed, feed_config, on_error=on_error)).select(*HEARTBEAT.fieldNames())


def _closing_time(latest: datetime | None, delay: str, duration: str) -> datetime | None:
    """A measurement time late enough to close every window up to the one that holds ``latest``."""
    if latest is None:
        return None
    step = timecols.duration_seconds(duration)
    epoch = latest.replace(tzinfo=timezone.utc).timestamp()
    window_end = datetime.fromtimestamp(epoch - epoch % step + step, tz=timezone.utc)
    return window_end + timedelta(seconds=timecols.duration_seconds(delay))


def ontime_hourly_job(
    spark: SparkSession,
    source: str,
    delay: str = config.ONTIME_WATERMARK,
    flush: bool = False,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Run the on-time job over the log of ``source``; return the stored points.

    Hours still open stay open for the next run.  With ``flush`` the run ends
    by closing them, which declares the input complete: later readings of those
    hours are dropped.  The number of readings that the watermark dropped, which
    is known then, is stored in the job's report.  ``max_files_per_trigger``
    caps the log files read per micro-batch.  Rejected messages are set aside
    with their reason (see ``quarantine``).

    The store is the one that ``series_backfill_job`` repairs.
    """
    checkpoint_root(spark)
    log = runner.log_stream(spark, source, max_files_per_trigger)
    heartbeat_path = runner.ensure_table(spark, runner.job_dir(spark, source, "ontime", "heartbeat"), HEARTBEAT)
    heartbeats = spark.readStream.schema(HEARTBEAT).parquet(heartbeat_path)
    readings = _ontime(log, tables.feed_config(spark, source)).unionByName(heartbeats)
    points = store_dir(spark, source, "points")
    closed = runner.job_dir(spark, source, "ontime", "closed")

    folder = runner.job_dir(spark, source, "ontime")

    def run() -> None:
        runner.run_to_end(_store_hours(readings, points, closed, runner.job_dir(spark, source, "ontime", "_ck"), delay, None))

    run()
    # The audit runs last, so the log it has read includes all that the readings came from.
    runner.run_to_end(start_audit(tables.spread(runner.log_stream(spark, source, max_files_per_trigger)), tables.feed_config(spark, source), folder))
    if flush:
        latest, n = None, 0
        if store.exists(spark, f"{folder}/audit"):
            latest, n = store.read(spark, f"{folder}/audit", AUDIT).agg(F.max("latest"), F.sum("n")).first()
        beat = _closing_time(latest, delay, "1 hour")
        last = spark.read.schema(HEARTBEAT).parquet(heartbeat_path).agg(F.max("created_timestamp")).first()[0]
        if beat is not None and (last is None or last.replace(tzinfo=timezone.utc) < beat):
            spark.createDataFrame([(None, None, None, beat)], HEARTBEAT).write.mode("append").parquet(heartbeat_path)
            run()
        stored = spark.read.schema(CLOSED).parquet(closed).agg(F.sum("n")).first()[0] if n else 0
        report = spark.createDataFrame([(datetime.now(timezone.utc), n - stored)], "run_at timestamp, readings_dropped long")
        store.append(report, runner.job_dir(spark, source, "ontime", "report"))
    out = store.read(spark, points, schema=POINTS) if store.exists(spark, points) else spark.createDataFrame([], POINTS)
    return out.where(F.col("timestamp").isNotNull()).select("collection", "metadata", "timestamp", "value")


def ontime_hourly_replay(spark: SparkSession, source: str) -> DataFrame:
    """Run the on-time job over a complete log and close its last hours; return the stored points."""
    return ontime_hourly_job(spark, source, flush=True)


DAILY = T.StructType(
    [
        T.StructField("sender_no", T.IntegerType()),
        T.StructField("sensor_type", T.StringType()),
        T.StructField("max_value", T.DoubleType()),
        T.StructField("min_value", T.DoubleType()),
        T.StructField("sum_value", T.DoubleType()),
        T.StructField("avg_value", T.DoubleType()),
        T.StructField("n", T.LongType()),
        T.StructField("day", T.DateType()),
    ]
)


def stream_daily_rollup(spark: SparkSession, source: str, delay: str = config.ONTIME_WATERMARK, flush: bool = False) -> DataFrame:
    """Daily statistics per sensor as a stream, chained on the hourly ones; return the stored days.

    Days are stored partitioned by day once the watermark passes their end;
    with ``flush`` the run ends by closing the last day.
    """
    ingest.ingest(spark, source)
    judged = ingest.judged_stream(spark, source, ("ontime",))
    heartbeat_path = runner.ensure_table(spark, runner.job_dir(spark, source, "daily", "heartbeat"), HEARTBEAT)
    heartbeats = spark.readStream.schema(HEARTBEAT).parquet(heartbeat_path)
    readings = judged.select(*HEARTBEAT.fieldNames()).unionByName(heartbeats).withWatermark("created_timestamp", delay)
    daily = aggregate.streaming_daily_stats(readings)
    path = runner.job_dir(spark, source, "daily", "out")
    checkpoint = runner.job_dir(spark, source, "daily", "_ck")

    def run() -> list[dict]:
        return runner.run_to_end(runner.file_sink(daily, path, checkpoint, ("day",), cluster=True))

    run()
    if flush:
        latest = store.read(spark, ingest.judged_path(spark, source), ingest.JUDGED).where("outcome = 'ontime'").agg(F.max("created_timestamp")).first()[0]
        beat = _closing_time(latest, delay, "1 day")
        last = spark.read.schema(HEARTBEAT).parquet(heartbeat_path).agg(F.max("created_timestamp")).first()[0]
        if beat is not None and (last is None or last.replace(tzinfo=timezone.utc) < beat):
            spark.createDataFrame([(None, None, None, beat)], HEARTBEAT).write.mode("append").parquet(heartbeat_path)
            run()
    out = store.read(spark, path, schema=DAILY)
    return out.select("sender_no", "sensor_type", "day", "max_value", "min_value", "sum_value", "avg_value", "n")
