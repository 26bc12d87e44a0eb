"""Stored time-series points: compaction, consistency checks and rollups.

Hourly aggregates are stored as four points per series and hour, one in each
of the collections ``<type>Max``, ``<type>Min``, ``<type>Sum`` and
``<type>Avg``.  A *series-hour* is ``(metadata.sender_no, metadata.type,
timestamp)``; only points whose collection prefix equals ``metadata.type``
belong to one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorlake import config
from sensorlake.functions import timecols

_STAT_NAMES = ("Max", "Min", "Sum", "Avg")
_COLLECTION = r"^(.*)(Max|Min|Sum|Avg)$"


def stat_points(points: DataFrame) -> DataFrame:
    """Distinct statistic points: ``sender_no``, ``type``, ``timestamp``, ``stat``, ``value``.

    Exact repeats (same collection, series, timestamp and value) count once.
    """
    prefix = F.regexp_extract("collection", _COLLECTION, 1)
    stat = F.regexp_extract("collection", _COLLECTION, 2)
    df = points.where(F.col("metadata").isNotNull()).select(
        F.col("metadata.sender_no").alias("sender_no"),
        F.col("metadata.type").alias("type"),
        "timestamp",
        stat.alias("stat"),
        prefix.alias("_prefix"),
        "value",
    )
    df = df.where((F.col("stat") != "") & (F.col("_prefix") == F.col("type"))).drop("_prefix")
    return df.distinct()


def series_hours(points: DataFrame) -> DataFrame:
    """One row per series-hour with, per statistic, its number of distinct values and a value.

    Columns ``n_max`` .. ``n_avg`` count the distinct values of each statistic;
    ``max_v`` .. ``avg_v`` hold the value when there is exactly one;
    ``n_points`` counts the series-hour's distinct points.
    """
    df = stat_points(points)
    aggs: list[Column] = [F.count(F.lit(1)).alias("n_points")]
    for name in _STAT_NAMES:
        is_stat = F.col("stat") == name
        low = name.lower()
        aggs.append(F.count(F.when(is_stat, 1)).alias(f"n_{low}"))
        aggs.append(F.max(F.when(is_stat, F.col("value"))).alias(f"{low}_v"))
    return df.groupBy("sender_no", "type", "timestamp").agg(*aggs)


def consistency(points: DataFrame) -> DataFrame:
    """Status of each stored series-hour: missing, conflict, disorder or ok."""
    h = series_hours(points)
    counts = [F.col(f"n_{s.lower()}") for s in _STAT_NAMES]
    missing = counts[0] == 0
    conflict = counts[0] >= 2
    for c in counts[1:]:
        missing = missing | (c == 0)
        conflict = conflict | (c >= 2)
    ordered = (F.col("min_v") <= F.col("avg_v")) & (F.col("avg_v") <= F.col("max_v"))
    status = (
        F.when(missing, F.lit("missing"))
        .when(conflict, F.lit("conflict"))
        .when(~ordered, F.lit("disorder"))
        .otherwise(F.lit("ok"))
    )
    return h.select("sender_no", "type", "timestamp", "n_points", status.alias("status"))


def countable_hours(points: DataFrame) -> DataFrame:
    """Series-hours that can be rolled up, with their UTC day and recovered count ``_n``."""
    h = series_hours(points)
    usable = F.lit(True)
    for s in _STAT_NAMES:
        usable = usable & (F.col(f"n_{s.lower()}") == 1)
    h = h.where(usable & (F.col("avg_v") != 0))
    return h.select(
        "sender_no",
        "type",
        "timestamp",
        timecols.utc_day(timecols.add_seconds(F.col("timestamp"), -3600)).alias("day"),
        "max_v",
        "min_v",
        "sum_v",
        F.round(F.col("sum_v") / F.col("avg_v")).cast("long").alias("_n"),
    )


def daily_from_points(points: DataFrame) -> DataFrame:
    """Daily statistics per series from complete, single-valued stored hours.

    A point's timestamp is its hour's end, so the day is that of
    ``timestamp - 1 hour``.  An hour's count is recovered as ``sum / avg``
    rounded; hours with a missing or conflicting statistic, or ``avg = 0``,
    are left out.
    """
    h = countable_hours(points)
    out = h.groupBy("sender_no", "type", "day").agg(
        F.max("max_v").alias("max_value"),
        F.min("min_v").alias("min_value"),
        F.sum("sum_v").alias("sum_value"),
        F.sum("_n").alias("n"),
        F.count(F.lit(1)).alias("hours"),
    )
    return out.select(
        "sender_no",
        "type",
        "day",
        "max_value",
        "min_value",
        "sum_value",
        (F.col("sum_value") / F.col("n")).alias("avg_value"),
        "n",
        "hours",
    )


def retain(points: DataFrame, keep_days: int = 28) -> DataFrame:
    """Points with those of old days replaced by daily ones; ``resolution`` tells them apart.

    A day is old if it lies ``keep_days`` or more before the latest day that
    ``daily_from_points`` has.  Its hours that can be rolled up give one point
    per series and statistic, stamped with the day's end, under the smallest
    ``doc_id`` it replaces.  All other points stay as they are (``original``).
    Points that are daily already (``day``) are never rolled up again, so
    repeating this changes nothing.
    """
    if "resolution" not in points.columns:
        points = points.withColumn("resolution", F.lit("original"))
    hourly = points.where("resolution = 'original'")
    hours = countable_hours(hourly).select("sender_no", "type", F.col("timestamp").alias("_end"), "day")
    latest = hours.agg(F.max("day").alias("_latest"))
    hours = hours.join(F.broadcast(latest), F.col("day") <= F.date_sub("_latest", keep_days)).drop("_latest")
    of_hour = (
        F.col("metadata.sender_no").eqNullSafe(F.col("sender_no"))
        & (F.col("metadata.type") == F.col("type"))
        & (F.col("timestamp") == F.col("_end"))
        & (F.regexp_extract("collection", _COLLECTION, 1) == F.col("type"))
        & (F.col("resolution") == "original")
    )
    placed = points.join(hours, of_hour, "left")
    stat = F.regexp_extract("collection", _COLLECTION, 2)
    replaced = placed.where("day is not null").groupBy("collection", "metadata", "day").agg(F.min("doc_id").alias("doc_id"))
    daily = daily_from_points(hourly).withColumnRenamed("day", "_day")
    same = F.col("metadata.sender_no").eqNullSafe(F.col("sender_no")) & (F.col("metadata.type") == F.col("type")) & (F.col("day") == F.col("_day"))
    value = F.coalesce(*(F.when(stat == s, F.col(f"{s.lower()}_value")) for s in _STAT_NAMES))
    rolled = replaced.join(daily, same).select(
        "doc_id", "collection", "metadata", timecols.day_start(F.date_add("day", 1)).alias("timestamp"), value.alias("value"), F.lit("day").alias("resolution")
    )
    columns = ["doc_id", "collection", "metadata", "timestamp", "value", "resolution"]
    return placed.where("day is null").select(*columns).unionByName(rolled)


def compact(points: DataFrame) -> DataFrame:
    """One point per set of copies (equal collection, metadata, timestamp and value).

    The copy with the smallest ``doc_id`` is kept.  Null metadata equals null
    metadata; points that differ only in value are both kept.
    """
    kept = points.groupBy("collection", "metadata", "timestamp", "value").agg(F.min("doc_id").alias("doc_id"))
    return kept.select("doc_id", "collection", "metadata", "timestamp", "value")


def split_usable(points: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Statistic points with the metadata of their collection's type, and those without."""
    kinds = {f"{kind}{stat}": kind for kind in config.SENSOR_TYPES for stat in _STAT_NAMES}
    points = points.where(F.col("collection").isin(list(kinds)))
    kind = F.create_map(*(F.lit(x) for pair in kinds.items() for x in pair))[F.col("collection")]
    usable = F.coalesce(F.col("metadata.sender_no").isNotNull() & (F.col("metadata.type") == kind), F.lit(False))
    return points.where(usable), points.where(~usable)


def unify(stored: DataFrame, new: DataFrame) -> DataFrame:
    """One point per collection, metadata and timestamp of either side, with its ``origin``.

    A new point (``log``) wins over a stored one; of several stored ones that
    with the greatest ``doc_id``, compared as text.
    """
    place = ["collection", "metadata", "timestamp"]
    stored = stored.select(*place, F.struct(F.lit("").alias("log"), "doc_id", "value").alias("point"))
    new = new.select(*place, F.struct(F.lit("log").alias("log"), F.lit("").alias("doc_id"), "value").alias("point"))
    best = stored.unionByName(new).groupBy(*place).agg(F.max("point").alias("point"))
    return best.select(*place, F.col("point.value").alias("value"), F.when(F.col("point.log") == "log", "log").otherwise("stored").alias("origin"))
