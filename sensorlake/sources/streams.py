"""Streaming sources of wire messages.

Every source yields the message frame the decoder expects:
``log_offset, feed, exchange, routing_key, body, received_at``.

* ``message_log``: parquet files of a message log, read as they arrive.
* ``relay_lines``: folders of relayed text lines, one JSON reading per line.
  Lines carry no lane or type, so each feed is read with its routing key.
* ``kafka_messages``: a Kafka topic whose record key is the routing key.  It
  needs Spark's Kafka connector on the cluster's classpath.
* ``socket_lines``: a relay's TCP feed of text lines, for development only: a
  socket cannot replay after a failure, so it gives no exactly-once guarantee.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sensorlake import config, schemas

_LINE = T.StructType([T.StructField("value", T.StringType())])


def message_log(spark: SparkSession, folder: str, glob: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Parquet message-log files in ``folder`` as a stream, with the declared schema."""
    reader = spark.readStream.schema(schemas.WIRE_MESSAGES)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def relay_frames(spark: SparkSession, folder: str, glob: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Parquet files of deliveries taken from queues as a stream, with the declared schema."""
    reader = spark.readStream.schema(schemas.RELAY_FRAMES)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def relay_lines(
    spark: SparkSession,
    folder: str,
    routing_key: str,
    feed: str,
    exchange: str = config.SENSOR_EXCHANGE,
) -> DataFrame:
    """Text lines written by a relay into ``folder``, tagged with the feed's routing key.

    Lines have no log position; ``log_offset`` is null and ``received_at`` is
    the time the micro-batch read them.
    """
    lines = spark.readStream.schema(_LINE).format("text").load(folder)
    return _lines_as_messages(lines, routing_key, feed, exchange)


def _lines_as_messages(lines: DataFrame, routing_key: str, feed: str, exchange: str) -> DataFrame:
    return lines.select(
        F.lit(None).cast("long").alias("log_offset"),
        F.lit(feed).alias("feed"),
        F.lit(exchange).alias("exchange"),
        F.lit(routing_key).alias("routing_key"),
        F.col("value").alias("body"),
        F.current_timestamp().alias("received_at"),
    )


def socket_lines(
    spark: SparkSession,
    host: str,
    port: int,
    routing_key: str,
    feed: str,
    exchange: str = config.SENSOR_EXCHANGE,
) -> DataFrame:
    """Lines read from a relay's TCP socket, tagged with the feed's routing key (development only)."""
    lines = spark.readStream.format("socket").option("host", host).option("port", port).load()
    return _lines_as_messages(lines, routing_key, feed, exchange)


def kafka_messages(
    spark: SparkSession,
    bootstrap_servers: str,
    topic: str,
    exchange: str = config.SENSOR_EXCHANGE,
    starting_offsets: str = "earliest",
) -> DataFrame:
    """A Kafka topic as wire messages: key is the routing key, value the body.

    The feed is ``<topic>-<partition>`` and the log offset the record's offset
    within its partition, so a checkpointed query resumes exactly where it
    stopped.
    """
    records = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("subscribe", topic)
        .option("startingOffsets", starting_offsets)
        .load()
    )
    return records.select(
        F.col("offset").alias("log_offset"),
        F.concat_ws("-", F.col("topic"), F.col("partition").cast("string")).alias("feed"),
        F.lit(exchange).alias("exchange"),
        F.col("key").cast("string").alias("routing_key"),
        F.col("value").cast("string").alias("body"),
        F.col("timestamp").alias("received_at"),
    )
