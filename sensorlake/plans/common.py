"""Inputs shared by the queries: the judged log and its valid readings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorlake.operators import decode
from sensorlake.session import checkpoint_root, use_utc
from sensorlake.sources import tables


def judged_log(spark: SparkSession, source: str) -> DataFrame:
    """Every log row with its decoded reading and reject reason."""
    use_utc(spark)
    checkpoint_root(spark)
    return decode.judge_messages(tables.wire_messages(spark, source), tables.feed_config(spark, source))


def lane_readings(spark: SparkSession, source: str, lane: str) -> DataFrame:
    """Valid readings of one lane.

    Only the exact keys ``<lane>.<type>`` can give a valid reading of the
    lane, so the log is filtered on them at the parquet scan and no other row
    is decoded.
    """
    use_utc(spark)
    checkpoint_root(spark)
    log = tables.wire_messages(spark, source).where(F.col("routing_key").isin(decode.lane_keys(lane)))
    judged = decode.judge_messages(log, tables.feed_config(spark, source))
    return decode.valid(judged).where(F.col("lane") == lane)


def readings(spark: SparkSession, source: str) -> DataFrame:
    """Valid readings of both lanes, with the message columns kept."""
    return decode.valid(judged_log(spark, source))


def ontime_readings(spark: SparkSession, source: str) -> DataFrame:
    """Valid on-time readings; late-lane rows never reach an aggregate."""
    return lane_readings(spark, source, "ontime")


def late_readings(spark: SparkSession, source: str) -> DataFrame:
    """Valid late-lane readings."""
    return lane_readings(spark, source, "late")
