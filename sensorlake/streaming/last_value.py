"""A keyed table of each sensor's most recent reading, upserted batch by batch.

Each micro-batch is reduced to one row per sensor (latest reading by
measurement time, ties by log offset, and a count), merged with the current
table and written as a new snapshot partition named by the batch id.  A batch
id already applied is skipped, so a replayed batch changes nothing and a
restart leaves the table as one full run would.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sensorlake.session import checkpoint_root
from sensorlake.sources import store
from sensorlake.streaming import ingest, runner

SENSOR = ["area", "sender_no", "sensor_type"]
TABLE = T.StructType(
    [
        T.StructField("area", T.StringType()),
        T.StructField("sender_no", T.IntegerType()),
        T.StructField("sensor_type", T.StringType()),
        T.StructField("value", T.DoubleType()),
        T.StructField("created_timestamp", T.TimestampType()),
        T.StructField("lane", T.StringType()),
        T.StructField("log_offset", T.LongType()),
        T.StructField("n_seen", T.LongType()),
        T.StructField("batch_id", T.LongType()),
    ]
)
COLUMNS = [f.name for f in TABLE.fields if f.name != "batch_id"]


def latest_per_sensor(readings: DataFrame) -> DataFrame:
    """One row per sensor: its latest reading and how many readings it had."""
    order = F.struct("created_timestamp", "log_offset")
    out = readings.groupBy(*SENSOR).agg(
        F.max_by(F.struct("value", "created_timestamp", "lane", "log_offset"), order).alias("_r"),
        F.count(F.lit(1)).alias("n_seen"),
    )
    return out.select(*SENSOR, "_r.value", "_r.created_timestamp", "_r.lane", "_r.log_offset", "n_seen")


def merge(current: DataFrame, batch: DataFrame) -> DataFrame:
    """Merge a batch's latest rows into the table: newer readings replace, counts add up."""
    both = current.select(*COLUMNS).unionByName(batch.select(*COLUMNS))
    order = F.struct("created_timestamp", "log_offset")
    out = both.groupBy(*SENSOR).agg(
        F.max_by(F.struct("value", "created_timestamp", "lane", "log_offset"), order).alias("_r"),
        F.sum("n_seen").alias("n_seen"),
    )
    return out.select(*SENSOR, "_r.value", "_r.created_timestamp", "_r.lane", "_r.log_offset", "n_seen")


def latest_snapshot(spark: SparkSession, path: str) -> DataFrame | None:
    """The newest snapshot of the table, or None before the first batch."""
    if not store.exists(spark, path):
        return None
    table = store.read(spark, path, schema=TABLE)
    last = table.agg(F.max("batch_id")).first()[0]
    if last is None:
        return None
    return table.where(F.col("batch_id") == last)


def sensor_last_value(spark: SparkSession, source: str) -> DataFrame:
    """Stream the log into the keyed last-value table; return its newest snapshot."""
    checkpoint_root(spark)
    ingest.ingest(spark, source)
    valid = ingest.judged_stream(spark, source, ("ontime", "late")).select(
        *SENSOR, "value", "created_timestamp", "lane", "log_offset"
    )
    path = runner.job_dir(spark, source, "last_value", "table")

    def upsert(batch: DataFrame, batch_id: int) -> None:
        current = latest_snapshot(spark, path)
        if current is not None and current.select("batch_id").first()[0] >= batch_id:
            return
        reduced = latest_per_sensor(batch)
        merged = reduced if current is None else merge(current, reduced)
        merged = merged.withColumn("batch_id", F.lit(batch_id).cast("long")).checkpoint()
        store.replace_partitions(merged, path, ["batch_id"])

    query = (
        valid.writeStream.foreachBatch(upsert)
        .option("checkpointLocation", runner.job_dir(spark, source, "last_value", "_ck"))
        .trigger(availableNow=True)
        .start()
    )
    runner.run_to_end(query)
    snap = latest_snapshot(spark, path)
    if snap is None:
        return spark.createDataFrame([], TABLE).select(*COLUMNS)
    return snap.select(*COLUMNS)
