"""Approximate summaries with stated error bounds, computed in one pass with mergeable sketches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sensorlake.functions import timecols
from sensorlake.plans.common import ontime_readings, readings
from sensorlake.plans.judged_sql import with_readings

# The ten busiest sensors per arrival day with exact counts, ties by sensor (DuckDB).
APPROX_TOP_SENDERS_SQL = with_readings("""
, c AS (
    SELECT CAST(timezone('UTC', received_at) AS DATE) AS day, area, sender_no, sensor_type, count(*) AS est_rows
    FROM valid_readings GROUP BY 1, 2, 3, 4
), r AS (
    SELECT *, row_number() OVER (PARTITION BY day ORDER BY est_rows DESC, area, sender_no, sensor_type) AS rank FROM c
)
SELECT day, CAST(rank AS INTEGER) AS rank, area, sender_no, sensor_type, est_rows FROM r WHERE rank <= 10
""")

# Rank accuracy of percentile sketches: rank error at most n / ACCURACY.
ACCURACY = 10_000


def approx_distinct_senders(spark: SparkSession, source: str) -> DataFrame:
    """Approximate number of distinct active sensors per area and UTC day (HyperLogLog++, 1 % error)."""
    df = readings(spark, source).withColumn("day", timecols.utc_day(F.col("created_timestamp")))
    out = df.groupBy("area", "day").agg(
        F.approx_count_distinct(F.struct("sender_no", "sensor_type"), rsd=0.01).alias("est_sensors")
    )
    return out.select("area", "day", F.col("est_sensors").cast("double").alias("est_sensors"))


def approx_value_quantiles(spark: SparkSession, source: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of on-time values per type and UTC day."""
    df = ontime_readings(spark, source).withColumn("day", timecols.utc_day(F.col("created_timestamp")))
    out = df.groupBy("sensor_type", "day").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("value", [0.5, 0.9, 0.99], ACCURACY).alias("_q"),
    )
    return out.select(
        "sensor_type", "day", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99")
    )


def approx_transit_lag(spark: SparkSession, source: str) -> DataFrame:
    """Approximate distribution of relay transit time (arrival minus sending) per feed."""
    df = readings(spark, source).withColumn(
        "lag", timecols.seconds_diff_double(F.col("received_at"), F.col("event_timestamp"))
    )
    out = df.groupBy("feed").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("lag", [0.5, 0.95, 0.99], ACCURACY).alias("_q"),
        F.max("lag").alias("max_s"),
    )
    return out.select(
        "feed", "n", F.col("_q")[0].alias("p50_s"), F.col("_q")[1].alias("p95_s"), F.col("_q")[2].alias("p99_s"), "max_s"
    )


def approx_top_senders(spark: SparkSession, source: str, k: int = 10) -> DataFrame:
    """The ``k`` busiest physical sensors per UTC day of arrival.

    Counts per sensor and day are exact: they come from a hash aggregation
    with a map-side combine, whose output has one row per active sensor and
    day, so no sketch is needed to bound memory.  The top ``k`` per day is a
    row-number filter that Spark applies per task before its shuffle.
    """
    df = readings(spark, source).withColumn("day", timecols.utc_day(F.col("received_at")))
    counts = df.groupBy("day", "area", "sender_no", "sensor_type").agg(F.count(F.lit(1)).alias("est_rows"))
    w = Window.partitionBy("day").orderBy(F.desc("est_rows"), "area", "sender_no", "sensor_type")
    top = counts.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return top.select("day", F.col("rank").cast("int").alias("rank"), "area", "sender_no", "sensor_type", "est_rows")
