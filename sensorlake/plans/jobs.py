"""Batch jobs that maintain stored tables idempotently."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sensorlake.functions import timecols
from sensorlake.operators import aggregate
from sensorlake.plans import stats
from sensorlake.plans.judged_sql import with_readings
from sensorlake.session import checkpoint_root, store_dir, use_utc
from sensorlake.sources import store, tables

# Daily statistics per sensor from valid on-time readings (DuckDB).
DAILY_ROLLUP_JOB_SQL = with_readings("""
SELECT sender_no, sensor_type, CAST(created_timestamp AS DATE) AS day,
       max(value) AS max_value, min(value) AS min_value, sum(value) AS sum_value,
       sum(value) / count(*) AS avg_value, count(*) AS n
FROM valid_readings WHERE lane = 'ontime'
GROUP BY 1, 2, 3
""")

# Hourly statistics over both lanes with the late rows counted (DuckDB).
LATE_INCLUSIVE_HOURLY_STATS_SQL = with_readings("""
SELECT sender_no, sensor_type, date_trunc('hour', created_timestamp) AS window_start,
       max(value) AS max_value, min(value) AS min_value, sum(value) AS sum_value,
       sum(value) / count(*) AS avg_value, count(*) AS n, count(*) FILTER (WHERE lane = 'late') AS n_late
FROM valid_readings
GROUP BY 1, 2, 3
""")

HOURLY_KEY = ["sender_no", "sensor_type", "window_start"]
HOURLY_COLUMNS = [*HOURLY_KEY, "max_value", "min_value", "sum_value", "avg_value", "n", "n_late"]
HOURLY_SCHEMA = T.StructType(
    [
        T.StructField("sender_no", T.IntegerType()),
        T.StructField("sensor_type", T.StringType()),
        T.StructField("window_start", T.TimestampType()),
        T.StructField("max_value", T.DoubleType()),
        T.StructField("min_value", T.DoubleType()),
        T.StructField("sum_value", T.DoubleType()),
        T.StructField("avg_value", T.DoubleType()),
        T.StructField("n", T.LongType()),
        T.StructField("n_late", T.LongType()),
        T.StructField("day", T.DateType()),
    ]
)
POINTS_SCHEMA = T.StructType(
    [
        T.StructField("metadata", T.StructType([T.StructField("sender_no", T.IntegerType()), T.StructField("type", T.StringType())])),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("value", T.DoubleType()),
        T.StructField("collection", T.StringType()),
        T.StructField("date", T.DateType()),
    ]
)
DAILY_SCHEMA = T.StructType(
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


def daily_rollup_job(spark: SparkSession, source: str) -> DataFrame:
    """Daily statistics per sensor rolled up from the hourly on-time ones and stored by day.

    Rows are written partitioned by UTC day with dynamic partition overwrite:
    rerunning the job for a day replaces that day only.
    """
    daily = aggregate.daily_rollup(stats.hourly_sensor_stats(spark, source))
    path = store_dir(spark, source, "daily")
    store.replace_partitions(daily, path, ["day"])
    out = store.read(spark, path, schema=DAILY_SCHEMA)
    return out.select("sender_no", "sensor_type", "day", "max_value", "min_value", "sum_value", "avg_value", "n")


def _hourly_table(spark: SparkSession, source: str) -> str:
    """The stored hourly table, seeded from on-time statistics the first time."""
    path = store_dir(spark, source, "hourly")
    if not store.exists(spark, path):
        seed = stats.hourly_sensor_stats(spark, source).withColumn("n_late", F.lit(0).cast("long"))
        seed = seed.withColumn("day", timecols.utc_day(F.col("window_start")))
        store.replace_partitions(seed.select(*HOURLY_COLUMNS, "day"), path, ["day"])
    return path


def late_inclusive_hourly_stats(spark: SparkSession, source: str) -> DataFrame:
    """Restate the stored hourly statistics to include late readings.

    Hourly groups over valid readings of both lanes are compared with the
    stored table; only new or changed hours are merged in, by rewriting the
    days they fall on.  A rerun finds nothing changed and writes nothing.
    Returns the stored hourly table.
    """
    checkpoint_root(spark)
    path = _hourly_table(spark, source)
    fresh = stats.late_inclusive_stats(spark, source).withColumn("day", timecols.utc_day(F.col("window_start")))
    stored = store.read(spark, path, schema=HOURLY_SCHEMA)
    same = [F.col(f"f.{c}").eqNullSafe(F.col(f"s.{c}")) for c in HOURLY_COLUMNS if c not in ("sum_value", "avg_value")]
    # Sums of the same values differ in their last digits with the order of adding.
    same += [F.coalesce(F.abs(F.col("f.sum_value") - F.col("s.sum_value")) <= 1e-9 * F.greatest(F.abs("f.sum_value"), F.lit(1.0)), F.lit(False))]
    unchanged = same[0]
    for c in same[1:]:
        unchanged = unchanged & c
    changed = (
        fresh.alias("f")
        .join(stored.alias("s"), [F.col(f"f.{k}") == F.col(f"s.{k}") for k in HOURLY_KEY], "left")
        .where(~unchanged)
        .select("f.*")
        .checkpoint()
    )
    if not changed.isEmpty():
        store.merge(changed, path, ["day"], HOURLY_KEY, HOURLY_SCHEMA)
    return store.read(spark, path, schema=HOURLY_SCHEMA).select(*HOURLY_COLUMNS)


def series_backfill_job(
    spark: SparkSession,
    source: str,
    from_day: date | None = None,
    to_day: date | None = None,
) -> DataFrame:
    """Recompute the stored hourly points of ``[from_day, to_day]`` from the full log.

    Points (as ``to_points`` of the hourly on-time statistics, nothing dropped
    for lateness) are stored partitioned by collection and UTC day of the
    window start; only the partitions of the range are overwritten, so
    running the job twice leaves exactly these points and other days
    untouched.  A stored partition of the range that has no points any more is
    overwritten with one empty row, which readers skip.  Days default to the
    first and last day of the log, by arrival or measurement.
    """
    use_utc(spark)
    checkpoint_root(spark)
    # The hourly table is small (one row per sensor and hour); cutting it here
    # lets the day range and the points share one decode of the log.
    hourly = stats.hourly_sensor_stats(spark, source).withColumn("date", timecols.utc_day(F.col("window_start")))
    hourly = hourly.checkpoint()
    if from_day is None or to_day is None:
        arrived = tables.read_table(spark, source, "wire_messages").select(timecols.utc_day(F.col("received_at")).alias("date"))
        span = hourly.select("date").unionByName(arrived).agg(F.min("date").alias("lo"), F.max("date").alias("hi")).first()
        from_day = from_day or span["lo"]
        to_day = to_day or span["hi"]
    in_range = hourly.where(F.col("date").between(F.lit(from_day), F.lit(to_day)))
    points = aggregate.to_points(in_range.drop("date"))
    points = points.withColumn(
        "date", timecols.utc_day(timecols.add_seconds(F.col("timestamp"), -3600))
    )
    path = store_dir(spark, source, "points")
    if store.exists(spark, path):
        stored = store.read(spark, path, schema=POINTS_SCHEMA).where(F.col("date").between(F.lit(from_day), F.lit(to_day)))
        stale = stored.select("collection", "date").distinct().join(points, ["collection", "date"], "left_anti")
        # The partitions are about to be overwritten, so their names are written down first.
        points = points.unionByName(stale.checkpoint(), allowMissingColumns=True)
    store.replace_partitions(points, path, ["collection", "date"])
    out = store.read(spark, path, schema=POINTS_SCHEMA).where(F.col("date").between(F.lit(from_day), F.lit(to_day)))
    return out.where(F.col("timestamp").isNotNull()).select("collection", "metadata", "timestamp", "value")
