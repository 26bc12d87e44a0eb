"""Per-trigger statistics by arrival time, as the deployed consumers compute them.

Each micro-batch is aggregated on its own (no state across batches): on-time
readings grouped by arrival batch, sender and type, stamped with the batch's
end.  Rows are written partitioned by batch id with dynamic partition
overwrite, so a replayed batch replaces its own rows.  With a processing-time
trigger of one hour a live query writes one batch per hour; replaying a log,
arrival hours come from ``received_at``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from sensorlake.functions import timecols
from sensorlake.operators import aggregate
from sensorlake.session import checkpoint_root
from sensorlake.sources import store
from sensorlake.streaming import ingest, runner

OUT = T.StructType(
    [
        T.StructField("batch_end", T.TimestampType()),
        T.StructField("sender_no", T.IntegerType()),
        T.StructField("sensor_type", T.StringType()),
        T.StructField("max_value", T.DoubleType()),
        T.StructField("min_value", T.DoubleType()),
        T.StructField("sum_value", T.DoubleType()),
        T.StructField("avg_value", T.DoubleType()),
        T.StructField("n", T.LongType()),
        T.StructField("batch_id", T.LongType()),
    ]
)


def batch_stats(readings: DataFrame, batch_seconds: int) -> DataFrame:
    """Statistics of one micro-batch per arrival batch, sender and type."""
    df = readings.withColumn("_b", timecols.utc_floor(F.col("received_at"), batch_seconds))
    out = aggregate.with_avg(df.groupBy("_b", "sender_no", "sensor_type").agg(*aggregate.stat_aggs()))
    return out.select(
        timecols.add_seconds(F.col("_b"), batch_seconds).alias("batch_end"),
        "sender_no",
        "sensor_type",
        *aggregate.STAT_COLUMNS[:-1],
        "n",
    )


def start_batch_stats(
    readings: DataFrame, path: str, checkpoint: str, batch: str = "1 hour", trigger: dict | None = None
) -> StreamingQuery:
    """Start storing the statistics of each trigger's readings at ``path``; return the query's handle.

    An arrival hour that is split over triggers has one row per trigger,
    told apart by ``batch_id``.
    """
    seconds = timecols.duration_seconds(batch)

    def write(df: DataFrame, batch_id: int) -> None:
        stats = batch_stats(df, seconds).withColumn("batch_id", F.lit(batch_id).cast("long"))
        store.replace_partitions(stats, path, ["batch_id"])

    writer = readings.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    return writer.trigger(**(trigger or runner.TO_END)).start()


def stream_batch_stats(spark: SparkSession, source: str, batch: str = "1 hour") -> DataFrame:
    """Run the per-trigger statistics over the log to its end; return the stored rows."""
    checkpoint_root(spark)
    ingest.ingest(spark, source)
    readings = ingest.judged_stream(spark, source, ("ontime",))
    path = runner.job_dir(spark, source, "arrival_batches", "out")
    runner.run_to_end(start_batch_stats(readings, path, runner.job_dir(spark, source, "arrival_batches", "_ck"), batch))
    if not store.exists(spark, path):
        return spark.createDataFrame([], OUT)
    return store.read(spark, path, schema=OUT)
