"""Feeds, routing keys and queues over the message log."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sensorlake.functions import timecols, wire
from sensorlake.operators import routing
from sensorlake.session import store_dir, use_utc
from sensorlake.sources import store, tables

LOG_COLUMNS = ("log_offset", "feed", "routing_key", "body", "received_at")


# Topic routing in DuckDB: each pattern becomes an anchored regular expression
# over the key with a leading dot, matched against the distinct keys.
TOPIC_ROUTES_SQL = r"""
WITH patterns AS (
    SELECT DISTINCT exchange, queue,
           '^' || array_to_string(list_transform(string_split(binding_key, '.'), lambda w:
               CASE w WHEN '*' THEN '\.[^.]*' WHEN '#' THEN '(\.[^.]*)*' ELSE '\.' || regexp_escape(w) END), '') || '$' AS re
    FROM bindings WHERE exchange_type = 'topic'
), routes AS (
    SELECT DISTINCT k.exchange, k.routing_key, p.queue
    FROM (SELECT DISTINCT exchange, routing_key FROM wire_messages) k
    JOIN patterns p ON p.exchange = k.exchange AND regexp_full_match('.' || k.routing_key, p.re)
), deliveries AS (
    SELECT m.*, r.queue FROM wire_messages m JOIN routes r USING (exchange, routing_key)
)
"""
ROUTE_TOPIC_SQL = TOPIC_ROUTES_SQL + "SELECT log_offset, routing_key, queue FROM deliveries"
UNROUTED_MESSAGES_SQL = TOPIC_ROUTES_SQL + """
SELECT exchange, routing_key, count(*) AS n_rows, min(log_offset) AS first_offset, max(log_offset) AS last_offset
FROM wire_messages m WHERE NOT EXISTS (SELECT 1 FROM routes r WHERE r.exchange = m.exchange AND r.routing_key = m.routing_key)
GROUP BY 1, 2
"""
QUEUE_HOURLY_DEPTH_SQL = TOPIC_ROUTES_SQL + """
SELECT queue, date_trunc('hour', timezone('UTC', received_at)) AS hour_start, count(*) AS n, sum(octet_length(encode(body))) AS bytes
FROM deliveries GROUP BY 1, 2
"""
PUBLISH_MESSAGES_SQL = TOPIC_ROUTES_SQL + "SELECT queue, log_offset, routing_key, body FROM deliveries"
SELECT_FEED_SQL = """
SELECT log_offset, feed, exchange, routing_key, body, timezone('UTC', received_at) AS received_at
FROM wire_messages WHERE routing_key = 'ontime.temp'
"""
MERGE_FEEDS_SQL = """
SELECT log_offset, feed, routing_key, body, timezone('UTC', received_at) AS received_at
FROM wire_messages WHERE feed IN (SELECT feed FROM feed_config WHERE area IS NOT NULL)
"""
ROUTING_KEY_PARTS_SQL = """
SELECT routing_key, string_split(routing_key, '.')[1] AS lane, string_split(routing_key, '.')[2] AS sensor_type,
       CAST(len(string_split(routing_key, '.')) AS INTEGER) AS n_words, count(*) AS n_rows
FROM wire_messages GROUP BY routing_key
"""
ROUTE_DIRECT_SQL = """
SELECT m.log_offset, m.routing_key, b.queue
FROM wire_messages m
JOIN (SELECT DISTINCT binding_key, queue FROM bindings WHERE exchange = 'direct_sensors' AND exchange_type = 'direct') b
  ON b.binding_key = m.routing_key
"""
ROUTE_FANOUT_SQL = """
SELECT m.log_offset, q.queue
FROM wire_messages m,
     (SELECT DISTINCT queue FROM bindings WHERE exchange = 'broadcast' AND exchange_type IN ('fanout', 'headers')) q
"""


def select_feed(spark: SparkSession, source: str, lane: str = "ontime", sensor_type: str = "temp") -> DataFrame:
    """Log rows of one lane and type, as one queue of the deployment carries them."""
    log = tables.wire_messages(spark, source)
    return log.where(F.col("routing_key") == f"{lane}.{sensor_type}")


def merge_feeds(spark: SparkSession, source: str, feeds: Sequence[str] | None = None) -> DataFrame:
    """The lines of several relay feeds as one frame, duplicates kept.

    ``feeds`` defaults to every feed configured for an area.
    """
    log = tables.wire_messages(spark, source)
    if feeds is not None:
        return log.where(F.col("feed").isin(list(feeds))).select(*LOG_COLUMNS)
    area_feeds = tables.feed_config(spark, source).where(F.col("area").isNotNull()).select("feed").distinct()
    return log.join(area_feeds, "feed", "left_semi").select(*LOG_COLUMNS)


def routing_key_parts(spark: SparkSession, source: str) -> DataFrame:
    """Every distinct routing key taken apart into lane and type, with its row count."""
    keys = tables.wire_messages(spark, source).groupBy("routing_key").agg(F.count(F.lit(1)).alias("n_rows"))
    words = wire.key_words(F.col("routing_key"))
    return keys.select(
        "routing_key",
        F.get(words, 0).alias("lane"),
        F.get(words, 1).alias("sensor_type"),
        F.size(words).alias("n_words"),
        "n_rows",
    )


def route_topic(spark: SparkSession, source: str) -> DataFrame:
    """Each logged message delivered to every queue whose topic pattern matches its key."""
    log = tables.wire_messages(spark, source)
    routed = routing.route_topic(log, tables.bindings(spark, source))
    return routed.select("log_offset", "routing_key", "queue")


def route_direct(spark: SparkSession, source: str, exchange: str = "direct_sensors") -> DataFrame:
    """Messages delivered to queues whose direct binding key equals the routing key."""
    log = tables.wire_messages(spark, source)
    routed = routing.route_direct(log, tables.bindings(spark, source), exchange)
    return routed.select("log_offset", "routing_key", "queue")


def route_fanout(spark: SparkSession, source: str, exchange: str = "broadcast") -> DataFrame:
    """Every message delivered to every queue bound to a fanout or headers exchange."""
    log = tables.wire_messages(spark, source).select("log_offset")
    return routing.route_fanout(log, tables.bindings(spark, source), exchange).select("log_offset", "queue")


def unrouted_messages(spark: SparkSession, source: str) -> DataFrame:
    """Messages no binding of their exchange accepts, which a broker would drop.

    The log is counted per key first, so only the few distinct keys are matched.
    """
    log = tables.read_table(spark, source, "wire_messages")
    counts = log.groupBy("exchange", "routing_key").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.min("log_offset").alias("first_offset"),
        F.max("log_offset").alias("last_offset"),
    )
    return routing.unrouted(counts, tables.bindings(spark, source))


def queue_hourly_depth(spark: SparkSession, source: str) -> DataFrame:
    """Deliveries and body bytes each queue received per arrival hour.

    The log is counted per key and hour first, so only those counts are routed.
    """
    use_utc(spark)
    log = tables.read_table(spark, source, "wire_messages").withColumn("hour_start", timecols.utc_hour(F.col("received_at")))
    counts = log.groupBy("exchange", "routing_key", "hour_start").agg(
        F.count(F.lit(1)).alias("n"), F.sum(F.octet_length("body")).alias("bytes")
    )
    routed = routing.topic_routes(counts, tables.bindings(spark, source))
    return routed.groupBy("queue", "hour_start").agg(F.sum("n").alias("n"), F.sum("bytes").alias("bytes"))


def publish_messages(spark: SparkSession, source: str) -> DataFrame:
    """Append each routed message to its queue's folder and read the queues back.

    The write replaces the queues' folders, so a rerun leaves no duplicate
    deliveries.
    """
    routed = routing.route_topic(tables.wire_messages(spark, source), tables.bindings(spark, source))
    deliveries = routed.select("queue", "log_offset", "routing_key", "body")
    path = store_dir(spark, source, "queues")
    store.overwrite(deliveries, path, partition_by=("queue",))
    # Declared types: a queue may be named like a number, and there may be no delivery to infer them from.
    return store.read(spark, path, deliveries.schema).select("queue", "log_offset", "routing_key", "body")


def queue_consumer_lag(spark: SparkSession, source: str) -> DataFrame:
    """Per queue and UTC hour, how many deliveries the relay has not passed on as lines by then.

    ``lag`` is the running difference of the queue's deliveries and its relayed
    lines from the start of the data; redelivered frames only repeat a line.
    Both sides are counted per hour first, so the running total reads one row
    per queue and hour.
    """
    delivered = queue_hourly_depth(spark, source).select("queue", "hour_start", F.col("n").alias("n_delivered"), F.lit(0).cast("long").alias("n_relayed"))
    frames = tables.relay_frames(spark, source).where(~F.col("redelivered"))
    relayed = frames.groupBy("queue", timecols.utc_hour(F.col("delivered_at")).alias("hour_start")).agg(F.count(F.lit(1)).alias("n_relayed"))
    both = delivered.unionByName(relayed.withColumn("n_delivered", F.lit(0).cast("long")))
    hours = both.groupBy("queue", "hour_start").agg(F.sum("n_delivered").alias("n_delivered"), F.sum("n_relayed").alias("n_relayed"))
    so_far = Window.partitionBy("queue").orderBy("hour_start").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return hours.withColumn("lag", F.sum(F.col("n_delivered") - F.col("n_relayed")).over(so_far))
