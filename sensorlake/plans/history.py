"""The past: statistics as they stood at any time, and the log replayed at a later date."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sensorlake import schemas
from sensorlake.functions import timecols, wire
from sensorlake.operators import aggregate, decode
from sensorlake.plans.common import ontime_readings
from sensorlake.session import checkpoint_root, store_dir, use_utc
from sensorlake.sources import store, tables

HOUR = ["sender_no", "sensor_type", "window_start"]
# What one update added to an hour's statistics.
UPDATES = T.StructType(
    [
        T.StructField("sender_no", T.IntegerType()),
        T.StructField("sensor_type", T.StringType()),
        T.StructField("window_start", T.TimestampType()),
        T.StructField("known_from", T.TimestampType()),
        T.StructField("max_value", T.DoubleType()),
        T.StructField("min_value", T.DoubleType()),
        T.StructField("sum_value", T.DoubleType()),
        T.StructField("n", T.LongType()),
        T.StructField("date", T.DateType()),
    ]
)
_MERGED = {"max_value": F.max, "min_value": F.min, "sum_value": F.sum, "n": F.sum}


def point_history_job(spark: SparkSession, source: str) -> DataFrame:
    """Every version of each sensor's hourly statistics, as readings came in.

    Statistics are updated at the end of every UTC hour of arrival.  A version
    covers all on-time readings received before its update, ``known_from``, and
    holds until the next one, ``known_to``, or still holds if that is null.

    What is stored is the statistics of each update's own readings, by the
    update's date.  They never change once the hour is over, so earlier
    versions stay, and a rerun or a repeated batch adds none.
    """
    readings = ontime_readings(spark, source)
    readings = readings.withColumns({"window_start": timecols.utc_hour(F.col("created_timestamp")), "known_from": timecols.add_seconds(timecols.utc_hour(F.col("received_at")), 3600)})
    updates = readings.groupBy(*HOUR, "known_from").agg(*aggregate.stat_aggs()).withColumn("date", timecols.utc_day(F.col("known_from")))
    path = store_dir(spark, source, "point_history")
    store.merge(updates.select(*UPDATES.fieldNames()).checkpoint(), path, ["date"], [*HOUR, "known_from"], UPDATES)
    # An hour has at most one version per hour of arrival, however busy its sensor is.
    versions = Window.partitionBy(*HOUR).orderBy("known_from")
    so_far = versions.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    merged = [merge(name).over(so_far).alias(name) for name, merge in _MERGED.items()]
    history = store.read(spark, path, UPDATES).select(*HOUR, "known_from", F.lead("known_from").over(versions).alias("known_to"), *merged)
    return aggregate.with_avg(history).select(*HOUR, "known_from", "known_to", *aggregate.STAT_COLUMNS)


def point_history_read(spark: SparkSession, source: str, at: datetime) -> DataFrame:
    """The hourly statistics as they stood at ``at``, an instant in UTC if it has no zone.

    Only updates up to that day are read.
    """
    use_utc(spark)
    at = F.lit(at if at.tzinfo else at.replace(tzinfo=timezone.utc))
    known = store.read(spark, store_dir(spark, source, "point_history"), UPDATES)
    known = known.where((F.col("date") <= timecols.utc_day(at)) & (F.col("known_from") <= at))
    stats = known.groupBy(*HOUR).agg(*(merge(name).alias(name) for name, merge in _MERGED.items()))
    return aggregate.with_avg(stats).select(*HOUR, *aggregate.STAT_COLUMNS)


def log_replay_job(spark: SparkSession, source: str, shift_days: int = 28, slice_days: int = 7) -> DataFrame:
    """The message log replayed ``shift_days`` later, to drive simulations and load tests.

    Arrival moves by that many times 24 hours, and so do both times in the body
    of each valid reading, written on the clock its area has by then.  Rejected
    messages keep their bodies.  Every job can read the folder
    ``replay`` of the store in place of the log's.

    The log is written in slices of ``slice_days`` days of arrival, one after
    the other and each in order, so a stream that reads file by file gets them
    in that order over several batches.  Files of one slice are written side
    by side; shorter slices give a stricter order and take longer.  The first
    slice replaces an earlier replay.
    """
    use_utc(spark)
    checkpoint_root(spark)
    feed_config = tables.feed_config(spark, source)
    folder = store_dir(spark, source, "replay")
    store.overwrite(feed_config, tables.table_path(folder, "feed_config"))
    path = tables.table_path(folder, "wire_messages")
    shift = shift_days * 86400
    day = F.unix_date(timecols.utc_day(F.col("received_at")))
    span = tables.read_table(spark, source, "wire_messages").agg(F.min(day).alias("first"), F.max(day).alias("last")).first()
    # An empty log has one empty slice.
    first, last = span["first"] or 0, span["last"] or 0
    for start in range(first, last + 1, slice_days):
        low, high = (F.timestamp_seconds(F.lit(day * 86400)) for day in (start, start + slice_days))
        # This filter reaches the scan, which skips the row groups of other slices.
        part = tables.wire_messages(spark, source).where((F.col("received_at") >= low) & (F.col("received_at") < high))
        # Decoding and writing keep this order.
        part = part.repartitionByRange("received_at", "log_offset").sortWithinPartitions("received_at", "log_offset")
        judged = decode.with_zone(decode.judge_messages(part, feed_config), F.col("area"), feed_config)
        times = (wire.timestamp_to_parts(timecols.add_seconds(F.col(name), shift), F.col("_zone")) for name in ("created_timestamp", "event_timestamp"))
        body = wire.format_body(F.col("sender_no"), F.col("area"), F.col("value"), *times)
        moved = judged.withColumns(
            {"body": F.when(F.col("reject_reason").isNull(), body).otherwise(F.col("body")), "received_at": timecols.add_seconds(F.col("received_at"), shift)}
        )
        write = store.overwrite if start == first else store.append
        write(moved.select(*schemas.WIRE_MESSAGES.fieldNames()), path)
    return tables.read_table(spark, folder, "wire_messages")
