"""Exact order statistics of integer-valued measures without collecting groups.

An exact median needs the sorted values of a group, and a sensor may hold a
third of all rows.  Counting rows per (group, value) first is an ordinary
aggregation with a map-side combine; the cumulative count then runs over one
row per *distinct value* of a group, a size bounded by the range of the
measure, not by the number of readings.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def lower_median(df: DataFrame, keys: Sequence[str], value: str, name: str = "median") -> DataFrame:
    """Per group, the value at position ceil(n/2) in ascending order (the lower median)."""
    hist = df.where(F.col(value).isNotNull()).groupBy(*keys, value).agg(F.count(F.lit(1)).alias("_c"))
    return lower_median_from_histogram(hist, keys, value, "_c", name)


def lower_median_from_histogram(hist: DataFrame, keys: Sequence[str], value: str, count: str, name: str = "median") -> DataFrame:
    """The lower median per group from a histogram of (keys, value, count) rows."""
    w = Window.partitionBy(*keys).orderBy(value).rowsBetween(Window.unboundedPreceding, 0)
    total = Window.partitionBy(*keys)
    hist = hist.select(
        *keys,
        value,
        F.sum(count).over(w).alias("_cum"),
        F.sum(count).over(total).alias("_n"),
    )
    target = F.ceil(F.col("_n") / F.lit(2))
    return hist.where(F.col("_cum") >= target).groupBy(*keys).agg(F.min(value).alias(name))
