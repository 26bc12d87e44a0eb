"""Queries and jobs over the stored time series."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sensorlake import schemas
from sensorlake.functions import timecols
from sensorlake.operators import series
from sensorlake.plans import stats
from sensorlake.session import store_dir, use_utc
from sensorlake.sources import store, tables


# Stored-series queries (DuckDB).
SERIES_HOURS_SQL = """
WITH p AS (
    SELECT DISTINCT metadata.sender_no AS sender_no, metadata.type AS type, timezone('UTC', "timestamp") AS ts,
           regexp_extract(collection, '^(.*)(Max|Min|Sum|Avg)$', 2) AS stat, value
    FROM series_points
    WHERE metadata IS NOT NULL AND regexp_extract(collection, '^(.*)(Max|Min|Sum|Avg)$', 1) = metadata.type
      AND regexp_full_match(collection, '^(.*)(Max|Min|Sum|Avg)$')
), h AS (
    SELECT sender_no, type, ts, count(*) AS n_points,
           count(*) FILTER (WHERE stat = 'Max') AS n_max, max(value) FILTER (WHERE stat = 'Max') AS max_v,
           count(*) FILTER (WHERE stat = 'Min') AS n_min, max(value) FILTER (WHERE stat = 'Min') AS min_v,
           count(*) FILTER (WHERE stat = 'Sum') AS n_sum, max(value) FILTER (WHERE stat = 'Sum') AS sum_v,
           count(*) FILTER (WHERE stat = 'Avg') AS n_avg, max(value) FILTER (WHERE stat = 'Avg') AS avg_v
    FROM p GROUP BY 1, 2, 3
)
"""
STORED_POINT_CONSISTENCY_SQL = SERIES_HOURS_SQL + """
SELECT sender_no, type, ts AS timestamp, n_points,
       CASE WHEN n_max = 0 OR n_min = 0 OR n_sum = 0 OR n_avg = 0 THEN 'missing'
            WHEN n_max > 1 OR n_min > 1 OR n_sum > 1 OR n_avg > 1 THEN 'conflict'
            WHEN NOT (min_v <= avg_v AND avg_v <= max_v) THEN 'disorder' ELSE 'ok' END AS status
FROM h
"""
DAILY_FROM_POINTS_SQL = SERIES_HOURS_SQL + """
, u AS (
    SELECT *, CAST(ts - INTERVAL 1 HOUR AS DATE) AS day, CAST(round(sum_v / avg_v) AS BIGINT) AS cnt
    FROM h WHERE n_max = 1 AND n_min = 1 AND n_sum = 1 AND n_avg = 1 AND avg_v != 0
)
SELECT sender_no, type, day, max(max_v) AS max_value, min(min_v) AS min_value, sum(sum_v) AS sum_value,
       sum(sum_v) / sum(cnt) AS avg_value, sum(cnt) AS n, count(*) AS hours
FROM u GROUP BY 1, 2, 3
"""
DASHBOARD_SERIES_READ_SQL = """
SELECT doc_id, timezone('UTC', "timestamp") AS timestamp, value FROM series_points
WHERE collection = 'tempAvg' AND metadata.sender_no = 0 AND metadata.type = 'temp'
ORDER BY "timestamp", doc_id
"""
SERIES_POINT_DEDUP_SQL = """
SELECT min(doc_id) AS doc_id, collection, metadata, timezone('UTC', "timestamp") AS timestamp, value
FROM series_points GROUP BY collection, metadata, "timestamp", value
"""


def daily_from_points(spark: SparkSession, source: str) -> DataFrame:
    """Stored hourly points rolled up to daily statistics per series."""
    use_utc(spark)
    return series.daily_from_points(tables.series_points(spark, source))


def stored_point_consistency(spark: SparkSession, source: str) -> DataFrame:
    """Each stored series-hour checked: all four statistics present, single-valued and ordered."""
    return series.consistency(tables.series_points(spark, source))


def dashboard_series_read(
    spark: SparkSession,
    source: str,
    collection: str = "tempAvg",
    sender_no: int = 0,
    sensor_type: str = "temp",
    start: datetime | None = None,
    end: datetime | None = None,
) -> DataFrame:
    """One stored series over ``[start, end)``, ordered by time, as a dashboard panel reads it.

    The filters reach the parquet scan, nested metadata fields included.
    """
    points = tables.series_points(spark, source)
    return _panel(points, collection, sender_no, sensor_type, start, end).select("doc_id", "timestamp", "value").orderBy("timestamp", "doc_id")


def _panel(points: DataFrame, collection: str, sender_no: int, sensor_type: str, start: datetime | None, end: datetime | None) -> DataFrame:
    cond = (
        (F.col("collection") == collection)
        & (F.col("metadata.sender_no") == sender_no)
        & (F.col("metadata.type") == sensor_type)
    )
    if start is not None:
        cond = cond & (F.col("timestamp") >= F.lit(start))
    if end is not None:
        cond = cond & (F.col("timestamp") < F.lit(end))
    return points.where(cond)


UNIFIED = T.StructType(
    [
        T.StructField("metadata", schemas.POINT_METADATA),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("value", T.DoubleType()),
        T.StructField("origin", T.StringType()),
        T.StructField("collection", T.StringType()),
        T.StructField("month", T.DateType()),
    ]
)


def _month(ts: Column) -> Column:
    return F.trunc(timecols.utc_day(ts), "month")


def unified_series_job(spark: SparkSession, source: str) -> DataFrame:
    """Merge the stored points of an earlier deployment with the log's hourly points into one series.

    The series is stored by collection and UTC month, for ``unified_series_read``.
    Where both have a point, the log's counts.  Statistic points whose metadata
    does not fit their collection are set aside in ``series_unusable``; other
    collections, such as raw points, stay out.  Both tables are replaced, so a
    rerun changes nothing.
    """
    usable, unusable = series.split_usable(tables.series_points(spark, source))
    unified = series.unify(usable, stats.to_points(spark, source)).withColumn("month", _month(F.col("timestamp")))
    path = store_dir(spark, source, "series")
    store.overwrite(unified.select(*UNIFIED.fieldNames()), path, partition_by=("collection", "month"))
    store.overwrite(unusable, store_dir(spark, source, "series_unusable"))
    return store.read(spark, path, UNIFIED).select("collection", "metadata", "timestamp", "value", "origin")


def unified_series_read(
    spark: SparkSession,
    source: str,
    collection: str = "tempAvg",
    sender_no: int = 0,
    sensor_type: str = "temp",
    start: datetime | None = None,
    end: datetime | None = None,
) -> DataFrame:
    """One series of the unified store over ``[start, end)``, ordered by time.

    Only the collection's folder is read, and of it the months of the range.
    """
    points = store.read(spark, store_dir(spark, source, "series"), UNIFIED)
    if start is not None:
        points = points.where(F.col("month") >= _month(F.lit(start)))
    if end is not None:
        points = points.where(F.col("month") <= _month(F.lit(end)))
    return _panel(points, collection, sender_no, sensor_type, start, end).select("timestamp", "value", "origin").orderBy("timestamp")


def series_point_dedup(spark: SparkSession, source: str) -> DataFrame:
    """Compact the stored series: points written twice by replayed batches are kept once.

    The compacted rows replace the stored series, partitioned by collection.
    """
    compacted = series.compact(tables.series_points(spark, source))
    path = store_dir(spark, source, "series_compacted")
    store.overwrite(compacted, path, partition_by=("collection",))
    return store.read(spark, path, schema=schemas.SERIES_POINTS).select(*schemas.SERIES_POINTS.fieldNames())


def series_retention_job(spark: SparkSession, source: str, keep_days: int = 28) -> DataFrame:
    """Keep recent statistics hourly and replace older ones by daily points.

    The result replaces the retained series, which is stored by collection.
    It is made from the stored points, which stay untouched, so a run that
    stops midway is made good by the next.
    """
    use_utc(spark)
    path = store_dir(spark, source, "series_retained")
    store.overwrite(series.retain(tables.series_points(spark, source), keep_days), path, partition_by=("collection",))
    columns = [*schemas.SERIES_POINTS.fieldNames(), "resolution"]
    return store.read(spark, path, T.StructType([*schemas.SERIES_POINTS, T.StructField("resolution", T.StringType())])).select(*columns)
