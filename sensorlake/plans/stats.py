"""Hourly and daily statistics per sensor."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorlake.functions import timecols
from sensorlake.operators import aggregate, dedup, gaps
from sensorlake.plans.common import ontime_readings, readings
from sensorlake.plans.judged_sql import with_readings

# Hourly statistics per sender and type over valid on-time readings (DuckDB).
HOURLY_SENSOR_STATS_SQL = with_readings("""
SELECT sender_no, sensor_type, date_trunc('hour', created_timestamp) AS window_start,
       max(value) AS max_value, min(value) AS min_value, sum(value) AS sum_value,
       sum(value) / count(*) AS avg_value, count(*) AS n
FROM valid_readings WHERE lane = 'ontime'
GROUP BY 1, 2, 3
""")

# One statistic of the hourly table (DuckDB).
SENSOR_STAT_SQL = with_readings("""
SELECT sender_no, sensor_type, date_trunc('hour', created_timestamp) AS window_start, {expr} AS {name}
FROM valid_readings WHERE lane = 'ontime'
GROUP BY 1, 2, 3
""")
SENSOR_MAX_SQL = SENSOR_STAT_SQL.format(expr="max(value)", name="max_value")
SENSOR_MIN_SQL = SENSOR_STAT_SQL.format(expr="min(value)", name="min_value")
SENSOR_SUM_SQL = SENSOR_STAT_SQL.format(expr="sum(value)", name="sum_value")
SENSOR_COUNT_SQL = SENSOR_STAT_SQL.format(expr="count(*)", name="n")
SENSOR_AVG_SQL = SENSOR_STAT_SQL.format(expr="sum(value) / count(*)", name="avg_value")

# Hourly statistics per physical sensor, areas apart (DuckDB).
AREA_HOURLY_STATS_SQL = with_readings("""
SELECT area, sender_no, sensor_type, date_trunc('hour', created_timestamp) AS window_start,
       max(value) AS max_value, min(value) AS min_value, sum(value) AS sum_value,
       sum(value) / count(*) AS avg_value, count(*) AS n
FROM valid_readings WHERE lane = 'ontime'
GROUP BY 1, 2, 3, 4
""")

# Hourly statistics per area and type with distinct senders (DuckDB).
TYPE_HOURLY_STATS_SQL = with_readings("""
SELECT area, sensor_type, date_trunc('hour', created_timestamp) AS window_start,
       max(value) AS max_value, min(value) AS min_value, sum(value) AS sum_value,
       sum(value) / count(*) AS avg_value, count(*) AS n, count(DISTINCT sender_no) AS n_senders
FROM valid_readings WHERE lane = 'ontime'
GROUP BY 1, 2, 3
""")

# Hourly statistics with copies of a message counted once (DuckDB).
EXACTLY_ONCE_HOURLY_STATS_SQL = with_readings("""
, firsts AS (
    SELECT * FROM valid_readings
    QUALIFY row_number() OVER (PARTITION BY routing_key, body ORDER BY log_offset) = 1
)
SELECT sender_no, sensor_type, date_trunc('hour', created_timestamp) AS window_start,
       max(value) AS max_value, min(value) AS min_value, sum(value) AS sum_value,
       sum(value) / count(*) AS avg_value, count(*) AS n
FROM firsts WHERE lane = 'ontime'
GROUP BY 1, 2, 3
""")

# Statistics per arrival hour (DuckDB).
ARRIVAL_BATCH_JOB_SQL = with_readings("""
SELECT date_trunc('hour', timezone('UTC', received_at)) + INTERVAL 1 HOUR AS batch_end, sender_no, sensor_type,
       max(value) AS max_value, min(value) AS min_value, sum(value) AS sum_value,
       sum(value) / count(*) AS avg_value, count(*) AS n
FROM valid_readings WHERE lane = 'ontime'
GROUP BY 1, 2, 3
""")

# One-hour windows sliding every fifteen minutes (DuckDB).
SLIDING_WINDOW_STATS_SQL = with_readings("""
, expanded AS (
    SELECT r.*, time_bucket(INTERVAL 15 MINUTE, created_timestamp) - INTERVAL 15 MINUTE * k AS window_start
    FROM valid_readings r, range(4) t(k) WHERE lane = 'ontime'
)
SELECT sender_no, sensor_type, window_start, window_start + INTERVAL 1 HOUR AS window_end,
       max(value) AS max_value, min(value) AS min_value, sum(value) AS sum_value,
       sum(value) / count(*) AS avg_value, count(*) AS n
FROM expanded GROUP BY 1, 2, 3, 4
""")

# Hourly statistics as points, one per statistic, stamped with the hour's end (DuckDB).
TO_POINTS_SQL = with_readings("""
, h AS (
    SELECT sender_no, sensor_type, date_trunc('hour', created_timestamp) AS ws,
           max(value) AS mx, min(value) AS mn, sum(value) AS sm, sum(value) / count(*) AS av
    FROM valid_readings WHERE lane = 'ontime' GROUP BY 1, 2, 3
)
SELECT sensor_type || s.stat AS collection, {'sender_no': sender_no, 'type': sensor_type} AS metadata,
       ws + INTERVAL 1 HOUR AS timestamp,
       CASE s.stat WHEN 'Max' THEN mx WHEN 'Min' THEN mn WHEN 'Sum' THEN sm ELSE av END AS value
FROM h, (VALUES ('Max'), ('Min'), ('Sum'), ('Avg')) s(stat)
""")

# Hourly averages with empty hours interpolated (DuckDB).
HOURLY_GAP_FILL_SQL = with_readings("""
, h AS (
    SELECT sender_no, sensor_type, date_trunc('hour', created_timestamp) AS ws, sum(value) / count(*) AS av
    FROM valid_readings WHERE lane = 'ontime' GROUP BY 1, 2, 3
), span AS (
    SELECT sender_no, sensor_type, min(ws) AS lo, max(ws) AS hi FROM h GROUP BY 1, 2
), hours AS (
    SELECT sender_no, sensor_type, unnest(generate_series(lo, hi, INTERVAL 1 HOUR)) AS ws FROM span
), joined AS (
    SELECT x.sender_no, x.sensor_type, x.ws, h.av,
           last_value(CASE WHEN h.av IS NOT NULL THEN x.ws END IGNORE NULLS) OVER w1 AS t0,
           last_value(h.av IGNORE NULLS) OVER w1 AS v0,
           first_value(CASE WHEN h.av IS NOT NULL THEN x.ws END IGNORE NULLS) OVER w2 AS t1,
           first_value(h.av IGNORE NULLS) OVER w2 AS v1
    FROM hours x LEFT JOIN h USING (sender_no, sensor_type, ws)
    WINDOW w1 AS (PARTITION BY x.sender_no, x.sensor_type ORDER BY x.ws ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
           w2 AS (PARTITION BY x.sender_no, x.sensor_type ORDER BY x.ws ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)
)
SELECT sender_no, sensor_type, ws AS window_start,
       coalesce(av, v0 + (v1 - v0) * epoch(ws - t0) / epoch(t1 - t0)) AS avg_value,
       av IS NULL AS filled
FROM joined
""")


def hourly_sensor_stats(spark: SparkSession, source: str) -> DataFrame:
    """Each sensor's hourly max, min, sum, average and count of valid on-time readings.

    Areas are merged: a sender number is one sensor per type across areas,
    as the deployed consumers count it.
    """
    return aggregate.window_stats(ontime_readings(spark, source))


def _one_stat(spark: SparkSession, source: str, column: str) -> DataFrame:
    stats = hourly_sensor_stats(spark, source)
    return stats.select("sender_no", "sensor_type", "window_start", column)


def sensor_max(spark: SparkSession, source: str) -> DataFrame:
    """Largest on-time value per sensor and hour."""
    return _one_stat(spark, source, "max_value")


def sensor_min(spark: SparkSession, source: str) -> DataFrame:
    """Smallest on-time value per sensor and hour."""
    return _one_stat(spark, source, "min_value")


def sensor_sum(spark: SparkSession, source: str) -> DataFrame:
    """Total of on-time values per sensor and hour."""
    return _one_stat(spark, source, "sum_value")


def sensor_count(spark: SparkSession, source: str) -> DataFrame:
    """Number of on-time readings per sensor and hour."""
    return _one_stat(spark, source, "n")


def sensor_avg(spark: SparkSession, source: str) -> DataFrame:
    """Mean on-time value per sensor and hour (sum divided by count)."""
    return _one_stat(spark, source, "avg_value")


def area_hourly_stats(spark: SparkSession, source: str) -> DataFrame:
    """Hourly on-time statistics per physical sensor, keeping areas apart."""
    stats = aggregate.window_stats(ontime_readings(spark, source), keys=("area", "sender_no", "sensor_type"))
    return stats


def type_hourly_stats(spark: SparkSession, source: str) -> DataFrame:
    """Hourly on-time statistics per area and type over all its sensors, with distinct senders."""
    df = ontime_readings(spark, source).withColumn("window_start", timecols.utc_hour(F.col("created_timestamp")))
    out = df.groupBy("area", "sensor_type", "window_start").agg(
        *aggregate.stat_aggs(), F.countDistinct("sender_no").alias("n_senders")
    )
    out = aggregate.with_avg(out)
    return out.select("area", "sensor_type", "window_start", *aggregate.STAT_COLUMNS, "n_senders")


def exactly_once_hourly_stats(spark: SparkSession, source: str) -> DataFrame:
    """Hourly on-time statistics with replayed and redelivered messages counted once.

    Log rows with equal routing key and body are one message; the copy with the
    smallest log offset counts.  Copies decode identically, so the readings are
    reduced to one row per message before the hourly aggregation.  Lane and
    type follow from the routing key, so they join the message key and the
    reduction keeps only fixed-width columns, which Spark hash-aggregates.
    """
    once = dedup.first_copies(
        ontime_readings(spark, source).select(
            "routing_key", "body", "lane", "sensor_type", "log_offset", "sender_no", "value", "created_timestamp"
        ),
        key=("routing_key", "body", "lane", "sensor_type"),
    )
    return aggregate.window_stats(once)


def late_inclusive_stats(spark: SparkSession, source: str) -> DataFrame:
    """Hourly statistics over valid readings of both lanes, with the late rows counted."""
    df = readings(spark, source).withColumn("window_start", timecols.utc_hour(F.col("created_timestamp")))
    out = df.groupBy("sender_no", "sensor_type", "window_start").agg(
        *aggregate.stat_aggs(), F.count(F.when(F.col("lane") == "late", 1)).alias("n_late")
    )
    out = aggregate.with_avg(out)
    return out.select("sender_no", "sensor_type", "window_start", *aggregate.STAT_COLUMNS, "n_late")


def arrival_batch_job(spark: SparkSession, source: str, batch: str = "1 hour") -> DataFrame:
    """Per-batch statistics as the deployed job makes them: on-time rows by arrival hour.

    Measurement time plays no part; ``batch_end`` is the batch start plus its
    length, the stamp the deployed job writes.
    """
    seconds = timecols.duration_seconds(batch)
    df = ontime_readings(spark, source).withColumn("_batch", timecols.utc_floor(F.col("received_at"), seconds))
    out = aggregate.with_avg(df.groupBy("_batch", "sender_no", "sensor_type").agg(*aggregate.stat_aggs()))
    return out.select(
        timecols.add_seconds(F.col("_batch"), seconds).alias("batch_end"),
        "sender_no",
        "sensor_type",
        "max_value",
        "min_value",
        "sum_value",
        "avg_value",
        "n",
    )


def sliding_window_stats(spark: SparkSession, source: str, duration: str = "1 hour", slide: str = "15 minutes") -> DataFrame:
    """On-time statistics per sensor over one-hour windows sliding every fifteen minutes."""
    return aggregate.sliding_stats(ontime_readings(spark, source), duration=duration, slide=slide)


def to_points(spark: SparkSession, source: str, label: str = "end") -> DataFrame:
    """Hourly statistics reshaped into time-series points, four per sensor and hour."""
    return aggregate.to_points(hourly_sensor_stats(spark, source), label=label)


def daily_stats(spark: SparkSession, source: str) -> DataFrame:
    """Daily statistics per sensor rolled up from the hourly ones."""
    return aggregate.daily_rollup(hourly_sensor_stats(spark, source))


def hourly_gap_fill(spark: SparkSession, source: str) -> DataFrame:
    """Each sensor's hourly average series with empty hours filled by linear interpolation."""
    return gaps.interpolate_hours(hourly_sensor_stats(spark, source))
