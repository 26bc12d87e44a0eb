"""Per-sensor statistics over time windows, and their rollups.

Maximum, minimum, sum and count are algebraic, so Spark combines them on the
map side before the shuffle: a sensor that sends a third of all rows still
leaves each map task as one partial row per window.  The average is always
``sum / n``, never an average of averages, so hourly rows roll up exactly.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorlake import config
from sensorlake.functions import timecols, wire

DEFAULT_KEYS = ("sender_no", "sensor_type")


def stat_aggs(value: str = "value") -> list[Column]:
    """max, min, sum and count of ``value``."""
    v = F.col(value)
    return [
        F.max(v).alias("max_value"),
        F.min(v).alias("min_value"),
        F.sum(v).alias("sum_value"),
        F.count(v).alias("n"),
    ]


def with_avg(df: DataFrame) -> DataFrame:
    """Add ``avg_value = sum_value / n``."""
    return df.withColumn("avg_value", F.col("sum_value") / F.col("n"))


STAT_COLUMNS = ("max_value", "min_value", "sum_value", "avg_value", "n")


def window_stats(
    readings: DataFrame,
    keys: Sequence[str] = DEFAULT_KEYS,
    time_col: str = "created_timestamp",
    duration: str = "1 hour",
) -> DataFrame:
    """Statistics per ``keys`` and tumbling UTC window of ``time_col``.

    One row per key and window holding at least one reading: ``window_start``,
    ``max_value``, ``min_value``, ``sum_value``, ``avg_value`` and ``n``.
    """
    seconds = timecols.duration_seconds(duration)
    df = readings.withColumn("window_start", timecols.utc_floor(F.col(time_col), seconds))
    out = df.groupBy(*keys, "window_start").agg(*stat_aggs())
    return with_avg(out).select(*keys, "window_start", *STAT_COLUMNS)


def streaming_window_stats(
    readings: DataFrame,
    keys: Sequence[str] = DEFAULT_KEYS,
    time_col: str = "created_timestamp",
    duration: str = "1 hour",
) -> DataFrame:
    """As ``window_stats``, with Spark's ``window`` so a watermark can close windows."""
    out = readings.groupBy(F.window(time_col, duration).alias("w"), *keys).agg(*stat_aggs())
    out = with_avg(out)
    return out.select(*keys, F.col("w.start").alias("window_start"), *STAT_COLUMNS)


def streaming_daily_stats(
    watermarked: DataFrame,
    keys: Sequence[str] = DEFAULT_KEYS,
    time_col: str = "created_timestamp",
) -> DataFrame:
    """Daily statistics chained on hourly ones, for a stream under a watermark.

    Hours are aggregated first and then rolled up into UTC days (max of
    maxima, min of minima, sums of sums and counts), so a day is written once
    the watermark passes its end.  Rows with a null value (heartbeats) move
    the watermark but form no hour.
    """
    hourly = watermarked.groupBy(F.window(time_col, "1 hour").alias("w"), *keys).agg(*stat_aggs())
    hourly = hourly.where(F.col("n") > 0)
    daily = hourly.groupBy(F.window(F.window_time("w"), "1 day").alias("d"), *keys).agg(
        F.max("max_value").alias("max_value"),
        F.min("min_value").alias("min_value"),
        F.sum("sum_value").alias("sum_value"),
        F.sum("n").alias("n"),
    )
    daily = with_avg(daily)
    return daily.select(*keys, timecols.utc_day(F.col("d.start")).alias("day"), *STAT_COLUMNS)


def sliding_stats(
    readings: DataFrame,
    keys: Sequence[str] = DEFAULT_KEYS,
    time_col: str = "created_timestamp",
    duration: str = "1 hour",
    slide: str = "15 minutes",
) -> DataFrame:
    """Statistics over windows of ``duration`` starting every ``slide`` (UTC aligned)."""
    out = readings.groupBy(*keys, F.window(time_col, duration, slide).alias("w")).agg(*stat_aggs())
    out = with_avg(out)
    return out.select(
        *keys,
        F.col("w.start").alias("window_start"),
        F.col("w.end").alias("window_end"),
        "max_value",
        "min_value",
        "sum_value",
        "avg_value",
        "n",
    )


def daily_rollup(hourly: DataFrame, keys: Sequence[str] = DEFAULT_KEYS) -> DataFrame:
    """Roll hourly statistics up to UTC days of ``window_start``.

    Max of maxima, min of minima, sum of sums and of counts; the average is
    recomputed from the daily sum and count.
    """
    df = hourly.withColumn("day", timecols.utc_day(F.col("window_start")))
    out = df.groupBy(*keys, "day").agg(
        F.max("max_value").alias("max_value"),
        F.min("min_value").alias("min_value"),
        F.sum("sum_value").alias("sum_value"),
        F.sum("n").alias("n"),
    )
    return with_avg(out).select(*keys, "day", *STAT_COLUMNS)


def to_points(stats: DataFrame, label: str = "end", duration: str = "1 hour") -> DataFrame:
    """Reshape per-window statistics into time-series points, four per row.

    ``collection`` is the type followed by Max, Min, Sum or Avg; ``metadata``
    holds ``sender_no`` and ``type``; ``timestamp`` is the window end
    (``label="end"``) or start (``label="start"``).  The count is not stored.
    """
    if label not in ("end", "start"):
        raise ValueError("label must be 'end' or 'start'")
    shift = timecols.duration_seconds(duration) if label == "end" else 0
    long = stats.select(
        "sender_no",
        "sensor_type",
        "window_start",
        F.col("max_value").alias("max"),
        F.col("min_value").alias("min"),
        F.col("sum_value").alias("sum"),
        F.col("avg_value").alias("avg"),
    ).unpivot(["sender_no", "sensor_type", "window_start"], list(config.STATS), "stat", "value")
    return long.select(
        wire.stat_collection(F.col("sensor_type"), F.col("stat")).alias("collection"),
        F.struct(F.col("sender_no").alias("sender_no"), F.col("sensor_type").alias("type")).alias("metadata"),
        timecols.add_seconds(F.col("window_start"), shift).alias("timestamp"),
        F.col("value").cast("double").alias("value"),
    )
