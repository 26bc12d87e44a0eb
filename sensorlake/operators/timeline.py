"""Ordered per-sensor computations that stay parallel for a hot sensor.

Gaps and sessions need each reading's predecessor in time.  A window
partitioned by sensor alone would sort a sensor's whole history in one task,
and one sensor may send a third of all rows.  Here the window is partitioned
by sensor *and* a time bucket (an hour by default), and values are carried
across buckets through a per-bucket summary, one row per sensor and bucket.

Readings are first reduced to one row per sensor and time.  Times are whole
seconds, so a window partition (one sensor-hour) never holds more than 3,600
rows, however many readings the sensor sends.  The reduced
table is checkpointed (written to the session's checkpoint folder): the
passes below read it several times, and without the cut each pass would
decode the message log again.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sensorlake.functions import timecols

BUCKET_SECONDS = 3600


def running_max(
    df: DataFrame,
    keys: Sequence[str],
    order: str,
    value: Column,
    name: str,
    inclusive: bool = True,
    bucket_seconds: int = BUCKET_SECONDS,
) -> DataFrame:
    """Add ``name``: the max of ``value`` over the rows of the same keys up to this row.

    Rows are ordered by the timestamp ``order``; with ``inclusive=False`` the
    row itself is left out.  Nulls are ignored.  Rows with equal ``order``
    should be distinct (reduce them first) so that "before" is well defined.
    """
    b = "_bucket"
    df = df.withColumn(b, timecols.utc_floor(F.col(order), bucket_seconds)).withColumn("_rv", value)
    inside = Window.partitionBy(*keys, b).orderBy(order).rowsBetween(Window.unboundedPreceding, 0 if inclusive else -1)
    df = df.withColumn("_local", F.max("_rv").over(inside))
    summary = df.groupBy(*keys, b).agg(F.max("_rv").alias("_bmax"))
    earlier = Window.partitionBy(*keys).orderBy(b).rowsBetween(Window.unboundedPreceding, -1)
    summary = summary.select(*keys, b, F.max("_bmax").over(earlier).alias("_carry"))
    df = df.join(summary, [*keys, b])
    return df.withColumn(name, F.greatest("_local", "_carry")).drop(b, "_rv", "_local", "_carry")


def previous_time(df: DataFrame, keys: Sequence[str], ts: str, name: str = "prev_ts") -> DataFrame:
    """Distinct ``(keys, ts)`` rows with ``name``, the previous distinct time of the same keys."""
    times = df.select(*keys, ts).distinct().checkpoint()
    return running_max(times, keys, ts, F.col(ts), name, inclusive=False)


def sessions(
    readings: DataFrame,
    keys: Sequence[str],
    ts: str,
    value: str,
    gap_seconds: int,
) -> DataFrame:
    """Maximal runs of readings, per keys, in which each follows the previous by at most the gap.

    Returns keys, ``session_start``, ``session_last`` (its last reading time),
    ``n`` and ``avg_value``.  Readings at equal times are reduced first, so
    repeats weigh in through their counts.
    """
    per_time = readings.groupBy(*keys, ts).agg(F.count(F.lit(1)).alias("_n"), F.sum(value).alias("_s")).checkpoint()
    per_time = running_max(per_time, keys, ts, F.col(ts), "_prev", inclusive=False)
    starts = F.when(
        F.col("_prev").isNull() | (timecols.seconds_diff_double(F.col(ts), F.col("_prev")) > F.lit(float(gap_seconds))),
        F.col(ts),
    )
    marked = running_max(per_time, keys, ts, starts, "session_start")
    out = marked.groupBy(*keys, "session_start").agg(
        F.max(ts).alias("session_last"), F.sum("_n").alias("n"), F.sum("_s").alias("_sum")
    )
    return out.select(*keys, "session_start", "session_last", "n", (F.col("_sum") / F.col("n")).alias("avg_value"))
