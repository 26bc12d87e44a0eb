"""Data quality over the message log: rejects, reconciliation, feed health, quarantine."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sensorlake import config
from sensorlake.functions import timecols, wire
from sensorlake.operators import decode, distribution
from sensorlake.plans.common import judged_log, late_readings, readings
from sensorlake.plans.judged_sql import with_readings
from sensorlake.session import store_dir
from sensorlake.sources import store, tables


# Quality reports over the judged log (DuckDB).
REJECT_SUMMARY_SQL = with_readings("""
SELECT feed, CAST(timezone('UTC', received_at) AS DATE) AS day, reject_reason, count(*) AS n_rows, min(log_offset) AS first_offset
FROM judged_log WHERE reject_reason IS NOT NULL GROUP BY 1, 2, 3
""")
LANE_RECONCILIATION_SQL = with_readings("""
SELECT feed, count(*) AS n_rows, count(*) FILTER (WHERE lane = 'ontime') AS n_ontime,
       count(*) FILTER (WHERE lane = 'late') AS n_late, count(reject_reason) AS n_rejected,
       count(*) FILTER (WHERE lane = 'ontime') + count(*) FILTER (WHERE lane = 'late') + count(reject_reason) = count(*) AS balanced
FROM judged_log GROUP BY feed
""")
FEED_HEALTH_SQL = with_readings("""
SELECT feed, date_trunc('hour', timezone('UTC', received_at)) AS hour_start, count(*) AS n_rows,
       count(reject_reason) AS n_rejected, count(*) - count(DISTINCT log_offset) AS n_repeated,
       max(CAST(trunc((epoch_us(timezone('UTC', received_at)) - epoch_us(event_timestamp)) / 1000000) AS BIGINT))
           FILTER (WHERE reject_reason IS NULL) AS max_lag_s
FROM judged_log GROUP BY 1, 2
""")
LATE_DELAY_PROFILE_SQL = with_readings("""
, d AS (
    SELECT area, sensor_type, CAST((epoch_us(event_timestamp) - epoch_us(created_timestamp)) / 1000000 AS BIGINT) AS delay
    FROM valid_readings WHERE lane = 'late'
)
SELECT area, sensor_type, count(*) AS n, count(*) FILTER (WHERE delay = 0) AS n_zero,
       min(delay) AS min_delay_s, max(delay) AS max_delay_s, avg(delay) AS mean_delay_s,
       list_sort(list(delay))[CAST(ceil(count(*) / 2) AS BIGINT)] AS median_delay_s
FROM d GROUP BY 1, 2
""")
PREVIEW_SQL = with_readings("""
, b AS (
    SELECT date_trunc('hour', timezone('UTC', received_at)) AS batch_start, *,
           row_number() OVER (PARTITION BY date_trunc('hour', timezone('UTC', received_at)) ORDER BY log_offset) AS position
    FROM valid_readings WHERE lane = 'late'
)
SELECT batch_start, CAST(position AS INTEGER) AS position, log_offset, sender_no, area, value, created_timestamp, event_timestamp
FROM b WHERE position <= 10
""")
INGEST_QUARANTINE_JOB_SQL = with_readings("""
SELECT log_offset, feed, routing_key, body, timezone('UTC', received_at) AS received_at, reject_reason
FROM judged_log WHERE reject_reason IS NOT NULL
""")


# Share of valid readings on the late lane per area, type and arrival hour (DuckDB).
HOURLY_LATENESS_SHARE_SQL = with_readings("""
SELECT area, sensor_type, date_trunc('hour', timezone('UTC', received_at)) AS hour_start, count(*) AS n,
       count(*) FILTER (WHERE lane = 'late') AS n_late, count(*) FILTER (WHERE lane = 'late') / count(*) AS late_share
FROM valid_readings GROUP BY 1, 2, 3
""")


def hourly_lateness_share(spark: SparkSession, source: str) -> DataFrame:
    """Share of valid readings that arrive on the late lane, per area, type and arrival hour.

    A rising share points at producers that buffer readings, for example
    after losing their connection.
    """
    df = readings(spark, source).withColumn("hour_start", timecols.utc_hour(F.col("received_at")))
    out = df.groupBy("area", "sensor_type", "hour_start").agg(
        F.count(F.lit(1)).alias("n"), F.count(F.when(F.col("lane") == "late", 1)).alias("n_late")
    )
    return out.withColumn("late_share", F.col("n_late") / F.col("n"))


def reject_summary(spark: SparkSession, source: str) -> DataFrame:
    """Daily count of rejected log rows per feed and reason, with the first offset of each."""
    bad = decode.rejected(judged_log(spark, source))
    return bad.groupBy("feed", timecols.utc_day(F.col("received_at")).alias("day"), "reject_reason").agg(
        F.count(F.lit(1)).alias("n_rows"), F.min("log_offset").alias("first_offset")
    )


def lane_reconciliation(spark: SparkSession, source: str) -> DataFrame:
    """Per feed: on-time, late and rejected rows must add up to all rows received."""
    j = judged_log(spark, source)
    out = j.groupBy("feed").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count(F.when(F.col("lane") == "ontime", 1)).alias("n_ontime"),
        F.count(F.when(F.col("lane") == "late", 1)).alias("n_late"),
        F.count(F.when(F.col("reject_reason").isNotNull(), 1)).alias("n_rejected"),
    )
    balanced = (F.col("n_ontime") + F.col("n_late") + F.col("n_rejected")) == F.col("n_rows")
    return out.withColumn("balanced", balanced)


def feed_health(spark: SparkSession, source: str) -> DataFrame:
    """Per feed and arrival hour: traffic, rejects, replays and the largest transit lag."""
    j = judged_log(spark, source).withColumn("hour_start", timecols.utc_hour(F.col("received_at")))
    lag = timecols.seconds_between(F.col("received_at"), F.col("event_timestamp"))
    out = j.groupBy("feed", "hour_start").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count(F.when(F.col("reject_reason").isNotNull(), 1)).alias("n_rejected"),
        F.count_distinct("log_offset").alias("_offsets"),
        F.max(F.when(F.col("reject_reason").isNull(), lag)).alias("max_lag_s"),
    )
    return out.select(
        "feed",
        "hour_start",
        "n_rows",
        "n_rejected",
        (F.col("n_rows") - F.col("_offsets")).alias("n_repeated"),
        "max_lag_s",
    )


def late_delay_profile(spark: SparkSession, source: str) -> DataFrame:
    """How late late-lane readings are, per area and type, with an exact lower median.

    Everything is derived from one histogram of delays per area and type, so
    the log is decoded once and no group is ever collected.
    """
    late = late_readings(spark, source)
    late = late.select(
        "area", "sensor_type", timecols.seconds_between(F.col("event_timestamp"), F.col("created_timestamp")).alias("d")
    )
    keys = ["area", "sensor_type"]
    hist = late.groupBy(*keys, "d").agg(F.count(F.lit(1)).alias("_c"))
    summary = hist.groupBy(*keys).agg(
        F.sum("_c").alias("n"),
        F.sum(F.when(F.col("d") == 0, F.col("_c")).otherwise(0)).alias("n_zero"),
        F.min("d").alias("min_delay_s"),
        F.max("d").alias("max_delay_s"),
        (F.sum(F.col("d") * F.col("_c")) / F.sum("_c")).alias("mean_delay_s"),
    )
    median = distribution.lower_median_from_histogram(hist, keys, "d", "_c", "median_delay_s")
    return summary.join(median, keys).select(
        *keys, "n", "n_zero", "min_delay_s", "max_delay_s", "mean_delay_s", "median_delay_s"
    )


def preview(spark: SparkSession, source: str, n: int = 10) -> DataFrame:
    """The first ``n`` valid late readings of each arrival hour, by log offset.

    The row-number filter lets Spark cut each batch to ``n`` rows per task
    before the shuffle, so a crowded hour never moves whole.
    """
    late = late_readings(spark, source)
    late = late.withColumn("batch_start", timecols.utc_hour(F.col("received_at")))
    w = Window.partitionBy("batch_start").orderBy("log_offset")
    ranked = late.withColumn("position", F.row_number().over(w)).where(F.col("position") <= n)
    return ranked.select(
        "batch_start",
        "position",
        "log_offset",
        "sender_no",
        "area",
        "value",
        "created_timestamp",
        "event_timestamp",
    )


QUARANTINE_COLUMNS = ("log_offset", "feed", "routing_key", "body", "received_at", "reject_reason")


READINGS = T.StructType(
    [
        T.StructField("lane", T.StringType()),
        T.StructField("sensor_type", T.StringType()),
        T.StructField("sender_no", T.IntegerType()),
        T.StructField("area", T.StringType()),
        T.StructField("value", T.DoubleType()),
        T.StructField("created_timestamp", T.TimestampType()),
        T.StructField("event_timestamp", T.TimestampType()),
        T.StructField("log_offset", T.LongType()),
        T.StructField("first_reason", T.StringType()),
        T.StructField("origin", T.StringType()),
        T.StructField("date", T.DateType()),
    ]
)


def _store_readings(rows: DataFrame, path: str, origin: str) -> None:
    """Replace the readings that came in by way of ``origin``."""
    rows = rows.withColumn("date", timecols.utc_day(F.col("created_timestamp")))
    store.overwrite(rows.select(*(n for n in READINGS.fieldNames() if n != "origin")), f"{path}/origin={origin}", partition_by=("lane", "date"))


def ingest_quarantine_job(spark: SparkSession, source: str) -> DataFrame:
    """Batch ingest of the log into a typed readings table and a quarantine table.

    Valid readings are written partitioned by origin, lane and UTC date of
    measurement; rejected rows, unchanged and with their reason, go to the
    quarantine.  Both writes replace earlier output, so a rerun never
    duplicates.  The job fails if readings plus quarantine do not add up to
    the input.  Returns the stored quarantine.
    """
    judged = judged_log(spark, source)
    readings_path = store_dir(spark, source, "readings")
    quarantine_path = store_dir(spark, source, "quarantine")
    _store_readings(decode.valid(judged).withColumn("first_reason", F.lit(None).cast("string")), readings_path, "log")
    store.overwrite(decode.rejected(judged).select(*QUARANTINE_COLUMNS), quarantine_path)
    n_in = tables.read_table(spark, source, "wire_messages").count()
    n_good = store.read(spark, readings_path, READINGS).where("origin = 'log'").count()
    n_bad = store.read(spark, quarantine_path).count()
    if n_good + n_bad != n_in:
        raise RuntimeError(f"ingest lost rows: {n_good} readings + {n_bad} rejected != {n_in} input rows")
    return store.read(spark, quarantine_path).select(*QUARANTINE_COLUMNS)


# Areas as some producers write them.
AREA_HABITS = {area.lower(): area for area in config.AREAS}


def quarantine_replay_job(spark: SparkSession, source: str) -> DataFrame:
    """Mend rejected rows whose only fault is a known habit of producers; move them to the readings.

    Routing keys lose what follows their first two words (``late.temp.A``), and
    areas may be in lower case.  Rows that are valid after that join the
    readings with the reason they were first rejected for; the rest is the new
    quarantine.

    Both tables are replaced by what the log gives, whatever they held.  A run
    that stops between the two writes leaves rows in both tables, never in
    none, and the next run sets this right.  Returns the recovered readings.
    """
    rejected = decode.rejected(judged_log(spark, source)).withColumn("first_reason", F.col("reject_reason"))
    first_two = F.substring_index("routing_key", ".", 2)
    mended = rejected.withColumns({"_key": F.col("routing_key"), "routing_key": first_two}).drop("reject_reason")
    again = decode.judge_messages(mended, tables.feed_config(spark, source), area_aliases=AREA_HABITS, carried=("first_reason", "_key"))
    again = again.checkpoint()
    readings_path = store_dir(spark, source, "readings")
    _store_readings(decode.valid(again), readings_path, "replay")
    left = decode.rejected(again).withColumns({"routing_key": F.col("_key"), "reject_reason": F.col("first_reason")})
    store.overwrite(left.select(*QUARANTINE_COLUMNS), store_dir(spark, source, "quarantine"))
    recovered = store.read(spark, readings_path, READINGS).where("origin = 'replay'")
    return recovered.select("log_offset", *decode.DECODED_COLUMNS, "first_reason")


LOADS = T.StructType(
    [
        T.StructField("batch_start", T.TimestampType()),
        T.StructField("log_offset", T.LongType()),
        T.StructField("sender_no", T.IntegerType()),
        T.StructField("area", T.StringType()),
        T.StructField("value", T.DoubleType()),
        T.StructField("created_timestamp", T.TimestampType()),
        T.StructField("event_timestamp", T.TimestampType()),
        T.StructField("lane", T.StringType()),
        T.StructField("sensor_type", T.StringType()),
        T.StructField("date", T.DateType()),
    ]
)
BATCH = ("lane", "sensor_type", "batch_start")


def strict_load_job(spark: SparkSession, source: str, on_error: str = "skip") -> DataFrame:
    """Load readings in hourly batches, each as a whole or not at all.

    A batch is one lane and sensor type received in one UTC hour.  One rejected
    row fails its batch; messages whose key names no lane and type belong to
    none.  Failed batches are recorded in ``failed_batches`` with their number
    of rejected rows and the first of these by log offset.  With
    ``on_error="fail"`` only batches before the first failed one are stored,
    and the job ends with an error that names it.

    Both tables are replaced, and a day of arrival, which holds its batches
    whole, appears in one step.  Returns the stored readings.
    """
    if on_error not in ("skip", "fail"):
        raise ValueError(f"on_error is 'skip' or 'fail', not {on_error!r}")
    words = wire.key_words(F.col("routing_key"))
    judged = judged_log(spark, source).where("reject_reason is null or reject_reason != 'bad_type'")
    judged = judged.withColumns({"lane": F.get(words, 0), "sensor_type": F.get(words, 1), "batch_start": timecols.utc_hour(F.col("received_at"))})
    # Written down, so that both passes judge the log once.
    judged = judged.select(*BATCH, "log_offset", "sender_no", "area", "value", "created_timestamp", "event_timestamp", "reject_reason").checkpoint()
    failed_path = store_dir(spark, source, "failed_batches")
    failed = decode.rejected(judged).groupBy(*BATCH).agg(F.count(F.lit(1)).alias("n_rejected"), F.min(F.struct("log_offset", "reject_reason")).alias("first"))
    store.overwrite(failed.select(*BATCH, "n_rejected", F.col("first.log_offset").alias("first_offset"), F.col("first.reject_reason").alias("reason")), failed_path)
    failed = store.read(spark, failed_path)
    loaded = judged.join(failed.select(*BATCH), list(BATCH), "left_anti")
    first = failed.orderBy("batch_start", "first_offset").first() if on_error == "fail" else None
    if first:
        loaded = loaded.where(F.col("batch_start") < F.lit(first.batch_start))
    path = store_dir(spark, source, "loads")
    loaded = loaded.withColumn("date", timecols.utc_day(F.col("batch_start")))
    store.overwrite(loaded.select(*LOADS.fieldNames()), path, partition_by=("date",))
    if first:
        raise RuntimeError(f"batch {first.lane}.{first.sensor_type} of {first.batch_start} failed: row {first.first_offset} is {first.reason}")
    return store.read(spark, path, LOADS).select("batch_start", "log_offset", *decode.DECODED_COLUMNS)
