"""What an event-time window job loses behind its watermark, computed in batch.

A streaming job that processes the log in arrival batches keeps a watermark:
the latest measurement time seen in earlier batches minus a delay.  A reading
whose window has already closed (window end at or before the watermark) is
dropped.  Replaying that rule over the stored log shows, per arrival batch,
how many readings a given delay would lose, which is how a delay is chosen.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sensorlake.functions import timecols


def watermark_drops(readings: DataFrame, delay: str = "4 hours", batch: str = "1 hour", window: str = "1 hour") -> DataFrame:
    """Per arrival batch: rows, rows dropped, and the watermark in force.

    ``readings`` holds ``received_at`` and ``created_timestamp``.  Batches are
    UTC intervals of ``batch`` of arrival time.  Readings are counted per batch
    and window first, in one pass; all that follows sees one row per batch,
    which lists its windows.
    """
    b, w, d = (timecols.duration_seconds(x) for x in (batch, window, delay))
    windows = readings.groupBy(
        timecols.utc_floor(F.col("received_at"), b).alias("batch_start"),
        timecols.add_seconds(timecols.utc_floor(F.col("created_timestamp"), w), w).alias("end"),
    ).agg(F.count(F.lit(1)).alias("n"), F.max("created_timestamp").alias("_latest"))
    batches = windows.groupBy("batch_start").agg(
        F.sum("n").alias("n_rows"), F.max("_latest").alias("_latest"), F.collect_list(F.struct("end", "n")).alias("_windows")
    )
    earlier = Window.orderBy("batch_start").rowsBetween(Window.unboundedPreceding, -1)
    batches = batches.withColumn("watermark", timecols.add_seconds(F.max("_latest").over(earlier), -d))
    closed = F.filter("_windows", lambda x: x["end"] <= F.col("watermark"))
    dropped = F.aggregate(closed, F.lit(0).cast("long"), lambda n, x: n + x["n"])
    return batches.select("batch_start", "n_rows", dropped.alias("n_dropped"), "watermark")
