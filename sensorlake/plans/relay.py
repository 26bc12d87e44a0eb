"""The relay: deliveries taken from broker queues, turned into clean text lines."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sensorlake.operators import relay
from sensorlake.session import store_dir
from sensorlake.sources import store, tables

LINES = T.StructType(
    [
        T.StructField("frame_id", T.LongType()),
        T.StructField("redelivered", T.BooleanType()),
        T.StructField("delivered_at", T.TimestampType()),
        T.StructField("line", T.StringType()),
        T.StructField("queue", T.StringType()),
    ]
)


def relay_job(spark: SparkSession, source: str, queues: Sequence[str] | None = None) -> DataFrame:
    """Store one clean line per delivered frame, then acknowledge the stored frames.

    Lines are written partitioned by queue; only after that write has
    committed are the frames' delivery tags recorded as acknowledged, so a
    crash before the acknowledgement leads to redelivery, never to loss.
    Both writes replace earlier output of the queues read, so a rerun stores
    each frame once and a run for some ``queues`` leaves the others as they were.
    Returns the stored lines.
    """
    frames = tables.relay_frames(spark, source)
    if queues is not None:
        frames = frames.where(F.col("queue").isin(list(queues)))
    write = store.overwrite if queues is None else store.replace_partitions
    lines_path = store_dir(spark, source, "relay", "lines")
    write(relay.relay_lines(frames), lines_path, partition_by=("queue",))
    stored = store.read(spark, lines_path, schema=LINES)
    if queues is not None:
        stored = stored.where(F.col("queue").isin(list(queues)))
    acks = stored.select("frame_id").join(frames.select("frame_id", "queue", "delivery_tag"), "frame_id")
    write(acks, store_dir(spark, source, "relay", "acks"), partition_by=("queue",))
    return stored.select("frame_id", "queue", "redelivered", "delivered_at", "line")
