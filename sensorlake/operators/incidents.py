"""Runs of consecutive bad readings, from the first one to recovery.

A reading's place among a sensor's good readings names its run: bad readings
with the same number of good ones before them are consecutive.  Counting in
order would put a busy sensor's whole history in one task, so readings are
counted within hours.  What leaves an hour is its runs of bad readings and its
number of good ones; those few rows are added up across hours.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sensorlake.functions import timecols


def incidents(readings: DataFrame, keys: Sequence[str], bad: Column, bucket_seconds: int = 3600) -> DataFrame:
    """One row per longest run of consecutive readings of the same ``keys`` for which ``bad`` holds.

    Readings are ordered by created_timestamp and log_offset; copies, equal in
    both, count once.  The columns are first_offset, the keys, started_at,
    last_bad_at, recovered_at (when the next reading was measured, null if
    there is none), n, min_value and max_value.
    """
    time, is_bad = F.col("created_timestamp"), F.col("_bad")
    hour = [*keys, "_hour"]
    rows = readings.select(*keys, "created_timestamp", "log_offset", "value", F.coalesce(bad, F.lit(False)).alias("_bad"))
    rows = rows.withColumn("_hour", timecols.utc_floor(time, bucket_seconds))

    # One sort serves everything within an hour, and copies stand next to each other in it.
    ordered = Window.partitionBy(*hour).orderBy("created_timestamp", "log_offset")
    is_copy = F.lag(time).over(ordered).eqNullSafe(time) & F.lag("log_offset").over(ordered).eqNullSafe(F.col("log_offset"))
    rows = rows.withColumns(
        {
            "_new": ~is_copy,
            "_starts": is_bad & ~F.lag("_bad", 1, False).over(ordered),
            "_next_at": F.lead(time).over(ordered),
            "_next_bad": F.lead("_bad").over(ordered),
        }
    )
    so_far = ordered.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    rows = rows.withColumn("_run", F.sum(F.when(~is_bad & F.col("_new"), 1).otherwise(0)).over(so_far))

    # Of the good readings only an hour's first and last are needed.
    rows = rows.where(is_bad | (F.col("_run") == 1) | F.col("_next_at").isNull())
    runs = rows.groupBy(*hour, "_run").agg(
        F.min(F.when(is_bad, time)).alias("_started_at"),
        F.min(F.when(F.col("_starts"), F.col("log_offset"))).alias("_first_offset"),
        F.max(F.when(is_bad, time)).alias("last_bad_at"),
        F.count(F.when(is_bad & F.col("_new"), 1)).alias("n"),
        F.min(F.when(is_bad, F.col("value"))).alias("min_value"),
        F.max(F.when(is_bad, F.col("value"))).alias("max_value"),
        F.min(F.when(~is_bad, time)).alias("_good_at"),
        F.max(F.when(is_bad & ~F.col("_next_bad"), F.col("_next_at"))).alias("_next_good"),
    )
    runs = runs.checkpoint()

    hours = runs.groupBy(*hour).agg(F.max("_run").alias("_good"), F.min("_good_at").alias("_first_good"))
    by_hour = Window.partitionBy(*keys).orderBy("_hour")
    hours = hours.select(
        *hour,
        F.coalesce(F.sum("_good").over(by_hour.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_before"),
        F.min("_first_good").over(by_hour.rowsBetween(1, Window.unboundedFollowing)).alias("_later_good"),
    )
    found = runs.where("n > 0").join(hours, hour).groupBy(*keys, (F.col("_before") + F.col("_run")).alias("_run")).agg(
        F.min(F.struct(F.col("_started_at").alias("created_timestamp"), F.col("_first_offset").alias("log_offset"))).alias("_first"),
        F.max("last_bad_at").alias("last_bad_at"),
        F.max(F.coalesce("_next_good", "_later_good")).alias("recovered_at"),
        F.sum("n").alias("n"),
        F.min("min_value").alias("min_value"),
        F.max("max_value").alias("max_value"),
    )
    first = F.col("_first")
    return found.select(
        first["log_offset"].alias("first_offset"), *keys, first["created_timestamp"].alias("started_at"), "last_bad_at", "recovered_at", "n", "min_value", "max_value"
    )
