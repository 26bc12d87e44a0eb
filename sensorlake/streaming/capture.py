"""Stateless streaming jobs: late capture, raw archive and range alerts.

Each streams the readings it needs from the judged log (see ``ingest``) and
appends the rows it keeps to an exactly-once file sink; rejected rows stay in
the ingest's quarantine.  None of them holds state or a watermark, so nothing
is ever dropped for lateness.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from sensorlake import config
from sensorlake.functions import timecols, wire
from sensorlake.operators import decode
from sensorlake.plans.judged_sql import with_readings
from sensorlake.sources import store
from sensorlake.streaming import ingest, runner

METADATA = T.StructType([T.StructField("sender_no", T.IntegerType()), T.StructField("type", T.StringType())])


# The streams' final output over the whole log (DuckDB).
LATE_CAPTURE_JOB_SQL = with_readings("""
SELECT log_offset, 'late' || upper(sensor_type[1]) || sensor_type[2:] AS collection, sender_no, area, value,
       event_timestamp, created_timestamp
FROM valid_readings WHERE lane = 'late'
""")
RAW_ARCHIVE_JOB_SQL = with_readings("""
SELECT log_offset, 'rawPoints' AS collection, {'sender_no': sender_no, 'type': sensor_type} AS metadata,
       event_timestamp AS timestamp, value
FROM valid_readings
""")
STREAM_RANGE_ALERTS_SQL = with_readings("""
, r AS (
    SELECT *, CASE sensor_type WHEN 'temp' THEN 18.3 WHEN 'hum' THEN 0.37 WHEN 'ups' THEN 0.82 ELSE 0 END AS lo,
              CASE sensor_type WHEN 'temp' THEN 29.4 WHEN 'hum' THEN 0.62 WHEN 'ups' THEN 1.0 ELSE 115 END AS hi
    FROM valid_readings
)
SELECT log_offset, area, sender_no, sensor_type, value, created_timestamp,
       CASE WHEN value < lo THEN 'low' ELSE 'high' END AS direction
FROM r WHERE value < lo OR value > hi
""")


def _kept(spark: SparkSession, source: str, outcomes: tuple[str, ...], max_files: int | None) -> DataFrame:
    """Valid readings of the given lanes, streamed from the judged log (brought up to date first).

    ``max_files`` caps the files of a micro-batch, so that a long log is read
    in steps and a failed run resumes at the last one.
    """
    ingest.ingest(spark, source, max_files)
    return ingest.judged_stream(spark, source, outcomes, max_files)


def _run(spark: SparkSession, source: str, job: str, kept: DataFrame, partition_by=()) -> str:
    """Run the kept rows to the end of the judged log; return their path."""
    path = runner.job_dir(spark, source, job, "out")
    runner.run_to_end(runner.file_sink(kept, path, runner.job_dir(spark, source, job, "_out_ck"), partition_by))
    return path


LATE_SCHEMA = T.StructType(
    [
        T.StructField("log_offset", T.LongType()),
        T.StructField("sender_no", T.IntegerType()),
        T.StructField("area", T.StringType()),
        T.StructField("value", T.DoubleType()),
        T.StructField("event_timestamp", T.TimestampType()),
        T.StructField("created_timestamp", T.TimestampType()),
        T.StructField("collection", T.StringType()),
        T.StructField("date", T.DateType()),
    ]
)


def late_rows(judged: DataFrame) -> DataFrame:
    """Valid late-lane readings, unaggregated, with their ``late<Type>`` collection.

    Both times are bound by name: ``created_timestamp`` is the measurement,
    ``event_timestamp`` the send time.
    """
    late = decode.valid(judged).where(F.col("lane") == "late")
    return late.select(
        "log_offset",
        "sender_no",
        "area",
        "value",
        "event_timestamp",
        "created_timestamp",
        wire.late_collection(F.col("sensor_type")).alias("collection"),
        timecols.utc_day(F.col("created_timestamp")).alias("date"),
    )


def start_late_capture(
    messages: DataFrame, feed_config: DataFrame, path: str, checkpoint: str, trigger: dict | None = None, on_error: str = "reject"
) -> StreamingQuery:
    """Start capturing the late readings of any stream of wire messages; return the query's handle.

    ``trigger`` is as for ``runner.file_sink``.  Rejected messages are skipped
    or, with ``on_error="fail"``, stop the query.
    """
    late = messages.where(F.col("routing_key").isin(decode.lane_keys("late")))
    rows = late_rows(decode.judge_messages(late, feed_config, on_error=on_error))
    return runner.file_sink(rows, path, checkpoint, ("collection", "date"), trigger=trigger)


def late_capture_job(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Keep every valid late reading, stored by collection and date; return the store.

    Rejected rows stay in the ingest's quarantine partitions.
    """
    path = _run(spark, source, "late", late_rows(_kept(spark, source, ("late",), max_files_per_trigger)), ("collection", "date"))
    out = store.read(spark, path, schema=LATE_SCHEMA)
    return out.select("log_offset", "collection", "sender_no", "area", "value", "event_timestamp", "created_timestamp")


RAW_SCHEMA = T.StructType(
    [
        T.StructField("log_offset", T.LongType()),
        T.StructField("metadata", METADATA),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("value", T.DoubleType()),
        T.StructField("collection", T.StringType()),
        T.StructField("date", T.DateType()),
    ]
)


def raw_points(judged: DataFrame, collection: str) -> DataFrame:
    """One point per valid reading of either lane, stamped with its send time."""
    points = decode.decode_point(judged)
    return points.select(
        "log_offset",
        "metadata",
        "timestamp",
        "value",
        F.lit(collection).alias("collection"),
        timecols.utc_day(F.col("timestamp")).alias("date"),
    )


def raw_archive_job(
    spark: SparkSession, source: str, collection: str = config.RAW_COLLECTION, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Archive every valid reading as a point in ``collection``; return the archive."""
    kept = _kept(spark, source, ("ontime", "late"), max_files_per_trigger)
    path = _run(spark, source, f"raw_{collection}", raw_points(kept, collection), ("collection", "date"))
    out = store.read(spark, path, schema=RAW_SCHEMA)
    return out.select("log_offset", "collection", "metadata", "timestamp", "value")


def range_direction(sensor_type: Column, value: Column) -> Column:
    """'low' or 'high' when the value is outside its type's expected range, else null."""
    expr = None
    for t, (lo, hi) in config.EXPECTED_RANGES.items():
        is_t = sensor_type == t
        low = F.when(is_t & (value < F.lit(lo)), F.lit("low"))
        expr = low if expr is None else expr.when(is_t & (value < F.lit(lo)), F.lit("low"))
        expr = expr.when(is_t & (value > F.lit(hi)), F.lit("high"))
    return expr


def range_alerts(judged: DataFrame) -> DataFrame:
    """An alert row for each valid reading outside its type's range; readings are not rejected."""
    df = decode.valid(judged).withColumn("direction", range_direction(F.col("sensor_type"), F.col("value")))
    return df.where(F.col("direction").isNotNull()).select(
        "log_offset", "area", "sender_no", "sensor_type", "value", "created_timestamp", "direction"
    )


ALERT_SCHEMA = T.StructType(
    [
        T.StructField("log_offset", T.LongType()),
        T.StructField("area", T.StringType()),
        T.StructField("sender_no", T.IntegerType()),
        T.StructField("sensor_type", T.StringType()),
        T.StructField("value", T.DoubleType()),
        T.StructField("created_timestamp", T.TimestampType()),
        T.StructField("direction", T.StringType()),
    ]
)


def stream_range_alerts(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream alerts for readings outside their type's expected range; return the alerts."""
    path = _run(spark, source, "alerts", range_alerts(_kept(spark, source, ("ontime", "late"), max_files_per_trigger)))
    return store.read(spark, path, schema=ALERT_SCHEMA)
