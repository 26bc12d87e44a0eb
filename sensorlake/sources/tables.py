"""Batch readers of the input tables, always with a declared schema."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from sensorlake import schemas


def table_path(source: str, name: str) -> str:
    """Path of table ``name`` in the folder ``source`` (one parquet per table)."""
    return os.path.join(source, f"{name}.parquet")


def read_table(spark: SparkSession, source: str, name: str) -> DataFrame:
    """Read table ``name`` from ``source`` with its declared schema."""
    return spark.read.schema(schemas.TABLES[name]).parquet(table_path(source, name))


# Tasks that decode the message log; unset, one per input split.
PARALLELISM_CONF = "spark.sensorlake.ingest.parallelism"


def spread(messages: DataFrame) -> DataFrame:
    """Deal messages out over as many tasks as ``spark.sensorlake.ingest.parallelism`` says, if it is set.

    Decoding is CPU bound.  The setting pays for its shuffle of the raw rows
    when the log arrives in few, large splits (a topic with few partitions,
    files of one row group).
    """
    parallelism = messages.sparkSession.conf.get(PARALLELISM_CONF, None)
    return messages.repartition(int(parallelism)) if parallelism else messages


def wire_messages(spark: SparkSession, source: str) -> DataFrame:
    """The message log."""
    return spread(read_table(spark, source, "wire_messages"))


def feed_config(spark: SparkSession, source: str) -> DataFrame:
    return read_table(spark, source, "feed_config")


def device_samples(spark: SparkSession, source: str) -> DataFrame:
    return read_table(spark, source, "device_samples")


def series_points(spark: SparkSession, source: str) -> DataFrame:
    return read_table(spark, source, "series_points")


def sensor_registry(spark: SparkSession, source: str) -> DataFrame:
    return read_table(spark, source, "sensor_registry")


def bindings(spark: SparkSession, source: str) -> DataFrame:
    return read_table(spark, source, "bindings")


def relay_frames(spark: SparkSession, source: str) -> DataFrame:
    return read_table(spark, source, "relay_frames")
