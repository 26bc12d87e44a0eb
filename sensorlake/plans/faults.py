"""Reports that point to faulty devices, and the readings table analysts start from."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sensorlake.functions import timecols
from sensorlake.operators import incidents, registry
from sensorlake.plans.common import ontime_readings, readings
from sensorlake.session import store_dir
from sensorlake.sources import store, tables
from sensorlake.streaming.capture import range_direction

SENSOR = list(registry.SENSOR)
REGISTERED = T.StructType(
    [
        T.StructField("log_offset", T.LongType()),
        T.StructField("area", T.StringType()),
        T.StructField("sender_no", T.IntegerType()),
        T.StructField("sensor_type", T.StringType()),
        T.StructField("lane", T.StringType()),
        T.StructField("value", T.DoubleType()),
        T.StructField("created_timestamp", T.TimestampType()),
        T.StructField("sensor_id", T.LongType()),
        T.StructField("label", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("date", T.DateType()),
    ]
)
INCIDENTS = T.StructType(
    [
        T.StructField("first_offset", T.LongType()),
        T.StructField("area", T.StringType()),
        T.StructField("sender_no", T.IntegerType()),
        T.StructField("sensor_type", T.StringType()),
        T.StructField("started_at", T.TimestampType()),
        T.StructField("last_bad_at", T.TimestampType()),
        T.StructField("recovered_at", T.TimestampType()),
        T.StructField("n", T.LongType()),
        T.StructField("min_value", T.DoubleType()),
        T.StructField("max_value", T.DoubleType()),
        T.StructField("date", T.DateType()),
    ]
)


def registered_readings_job(spark: SparkSession, source: str) -> DataFrame:
    """Store every valid reading with its sensor's registration and status when measured.

    The table is partitioned by UTC day of measurement and replaced by each
    run.  Returns the stored rows.
    """
    rows = registry.as_registered(readings(spark, source), tables.sensor_registry(spark, source))
    rows = rows.withColumn("date", timecols.utc_day(F.col("created_timestamp")))
    path = store_dir(spark, source, "registered")
    store.overwrite(rows.select(*REGISTERED.fieldNames()), path, partition_by=("date",))
    return store.read(spark, path, REGISTERED).drop("date")


def sensor_incident_job(spark: SparkSession, source: str) -> DataFrame:
    """Store one row per incident: a sensor's readings from leaving its type's expected range to recovery.

    Incidents are found anew in the whole log, as a late reading may extend,
    close or split one of any age, and replace the stored ones.  Returns them.
    """
    outside = range_direction(F.col("sensor_type"), F.col("value")).isNotNull()
    found = incidents.incidents(readings(spark, source), SENSOR, outside).withColumn("date", timecols.utc_day(F.col("started_at")))
    path = store_dir(spark, source, "incidents")
    store.overwrite(found.select(*INCIDENTS.fieldNames()), path, partition_by=("date",))
    return store.read(spark, path, INCIDENTS).drop("date")


def sensor_peer_comparison(spark: SparkSession, source: str) -> DataFrame:
    """Each sensor's daily mean beside the median over its area's sensors of the same type.

    Readings are reduced to one mean per sensor and day first, so a busy sensor
    weighs as much as any other.  The median is exact: the middle mean, or the
    mean of the two middle ones.
    """
    day = timecols.utc_day(F.col("created_timestamp"))
    means = ontime_readings(spark, source).groupBy(*SENSOR, day.alias("day")).agg((F.sum("value") / F.count("value")).alias("avg_value"))
    peers = Window.partitionBy("area", "sensor_type", "day")
    means = means.withColumns({"n_sensors": F.count(F.lit(1)).over(peers), "_place": F.row_number().over(peers.orderBy("avg_value", "sender_no"))})
    middle = (2 * F.col("_place")).between(F.col("n_sensors"), F.col("n_sensors") + 2)
    means = means.withColumn("group_median", F.avg(F.when(middle, F.col("avg_value"))).over(peers))
    return means.select(*SENSOR, "day", "avg_value", "group_median", "n_sensors")
