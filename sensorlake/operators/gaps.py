"""Complete hourly series: one row per hour, empty hours interpolated."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sensorlake.functions import timecols

SERIES_KEYS = ("sender_no", "sensor_type")


def interpolate_hours(
    hourly: DataFrame,
    keys: Sequence[str] = SERIES_KEYS,
    value: str = "avg_value",
    time_col: str = "window_start",
) -> DataFrame:
    """Every UTC hour from each series' first to last hour, with ``filled`` flags.

    Hours with data keep their value.  An empty hour gets the value on the
    straight line, by time, between the nearest earlier and later hours with
    data.  The input holds one row per series and hour, so each window
    partition is one series' hours, not its raw readings.
    """
    span = hourly.groupBy(*keys).agg(F.min(time_col).alias("_first"), F.max(time_col).alias("_last"))
    hours = span.select(
        *keys,
        F.explode(F.sequence(F.col("_first"), F.col("_last"), F.expr("INTERVAL 1 HOUR"))).alias(time_col),
    )
    known = hourly.select(*keys, time_col, F.col(value).alias("_v"))
    df = hours.join(known, [*keys, time_col], "left")
    w = Window.partitionBy(*keys).orderBy(time_col)
    before = w.rowsBetween(Window.unboundedPreceding, 0)
    after = w.rowsBetween(0, Window.unboundedFollowing)
    has = F.col("_v").isNotNull()
    df = df.select(
        "*",
        F.last(F.when(has, F.col("_v")), ignorenulls=True).over(before).alias("_v0"),
        F.last(F.when(has, F.col(time_col)), ignorenulls=True).over(before).alias("_t0"),
        F.first(F.when(has, F.col("_v")), ignorenulls=True).over(after).alias("_v1"),
        F.first(F.when(has, F.col(time_col)), ignorenulls=True).over(after).alias("_t1"),
    )
    frac = timecols.seconds_diff_double(F.col(time_col), F.col("_t0")) / timecols.seconds_diff_double(
        F.col("_t1"), F.col("_t0")
    )
    filled = F.col("_v0") + (F.col("_v1") - F.col("_v0")) * frac
    return df.select(
        *keys,
        time_col,
        F.when(has, F.col("_v")).otherwise(filled).alias(value),
        (~has).alias("filled"),
    )
