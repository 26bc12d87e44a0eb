"""Streaming readers of feeds and queues, and de-duplication of redeliveries."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sensorlake import schemas
from sensorlake.functions import timecols
from sensorlake.operators import routing
from sensorlake.plans.feeds import TOPIC_ROUTES_SQL
from sensorlake.session import checkpoint_root
from sensorlake.sources import store, tables
from sensorlake.streaming import runner

LINE_SCHEMA = T.StructType(
    [
        T.StructField("log_offset", T.LongType()),
        T.StructField("routing_key", T.StringType()),
        T.StructField("line", T.StringType()),
        T.StructField("received_at", T.TimestampType()),
    ]
)
QUEUE_SCHEMA = T.StructType(
    [
        T.StructField("log_offset", T.LongType()),
        T.StructField("routing_key", T.StringType()),
        T.StructField("body", T.StringType()),
        T.StructField("received_at", T.TimestampType()),
    ]
)
LOG_COLUMNS = ("log_offset", "feed", "routing_key", "body", "received_at")


# The streams' final output over the whole log (DuckDB).
READ_LINES_SQL = """
SELECT log_offset, routing_key, body AS line, timezone('UTC', received_at) AS received_at
FROM wire_messages WHERE feed = 'relay-a'
"""
READ_QUEUE_SQL = TOPIC_ROUTES_SQL + """
SELECT log_offset, routing_key, body, timezone('UTC', received_at) AS received_at
FROM deliveries WHERE queue = 'ontime_temperature'
"""
STREAM_DEDUP_REDELIVERIES_SQL = """
SELECT log_offset, feed, routing_key, body, timezone('UTC', received_at) AS received_at
FROM wire_messages
QUALIFY row_number() OVER (PARTITION BY routing_key, body ORDER BY log_offset) = 1
"""


def read_lines(spark: SparkSession, source: str, feed: str = "relay-a") -> DataFrame:
    """Relayed text lines of one feed as a stream, tagged with their routing key.

    Lines are kept unchanged, empty ones included.  The checkpoint records the
    log files read, so a restart resumes after them.  Returns the stored lines.
    """
    lines = runner.log_stream(spark, source).where(F.col("feed") == feed)
    lines = lines.select("log_offset", "routing_key", F.col("body").alias("line"), "received_at")
    path = runner.job_dir(spark, source, f"lines_{feed}", "out")
    runner.run_to_end(runner.file_sink(lines, path, runner.job_dir(spark, source, f"lines_{feed}", "_ck")))
    return store.read(spark, path, schema=LINE_SCHEMA)


def queue_patterns(bindings: DataFrame) -> DataFrame:
    """One row per topic exchange and queue: ``_qx``, ``queue`` and the alternation of its patterns.

    A message reaches a queue once when any of its patterns matches.  The rows
    come from the binding configuration, one per exchange and queue.
    """
    bound = bindings.where(F.col("exchange_type") == "topic")
    return bound.groupBy(F.col("exchange").alias("_qx"), "queue").agg(
        F.concat_ws("|", F.collect_set(F.concat(F.lit("("), routing.topic_regex(F.col("binding_key")), F.lit(")")))).alias(
            "_re"
        )
    )


def queue_filter(bindings: DataFrame, queue: str) -> DataFrame:
    """The pattern rows of one queue (see ``queue_patterns``)."""
    return queue_patterns(bindings.where(F.col("queue") == queue)).drop("queue")


def subscribe(messages: DataFrame, bindings: DataFrame, queue: str) -> DataFrame:
    """The messages a topic queue receives; works on a stream joined with static bindings."""
    patterns = queue_filter(bindings, queue)
    joined = messages.join(patterns, messages["exchange"] == patterns["_qx"])
    return joined.where(routing.topic_matches(F.col("routing_key"), F.col("_re"))).drop("_qx", "_re")


def route_stream(messages: DataFrame, bindings: DataFrame) -> DataFrame:
    """Every message joined to each topic queue of its exchange whose patterns match its key.

    Works on a stream: the static pattern rows (one per exchange and queue) meet
    each micro-batch in an equi-join on the exchange.
    """
    patterns = queue_patterns(bindings)
    joined = messages.join(patterns, messages["exchange"] == patterns["_qx"])
    return joined.where(routing.topic_matches(F.col("routing_key"), F.col("_re"))).drop("_qx", "_re")


PUBLISHED_SCHEMA = T.StructType(
    [
        T.StructField("log_offset", T.LongType()),
        T.StructField("routing_key", T.StringType()),
        T.StructField("body", T.StringType()),
        T.StructField("queue", T.StringType()),
    ]
)


def publish_stream(spark: SparkSession, source: str) -> DataFrame:
    """Route the log as it streams in and append each delivery to its queue's folder.

    The sink is exactly-once, so a restart adds no duplicate deliveries.
    Returns the stored deliveries.
    """
    routed = route_stream(runner.log_stream(spark, source), tables.bindings(spark, source))
    out = routed.select("log_offset", "routing_key", "body", "queue")
    path = runner.job_dir(spark, source, "published", "out")
    runner.run_to_end(runner.file_sink(out, path, runner.job_dir(spark, source, "published", "_ck"), ("queue",)))
    return store.read(spark, path, schema=PUBLISHED_SCHEMA).select("queue", "log_offset", "routing_key", "body")


def read_queue(spark: SparkSession, source: str, queue: str = "ontime_temperature") -> DataFrame:
    """Subscribe to one queue: the messages routed to it, as a checkpointed stream."""
    msgs = subscribe(runner.log_stream(spark, source), tables.bindings(spark, source), queue)
    msgs = msgs.select("log_offset", "routing_key", "body", "received_at")
    path = runner.job_dir(spark, source, f"queue_{queue}", "out")
    runner.run_to_end(runner.file_sink(msgs, path, runner.job_dir(spark, source, f"queue_{queue}", "_ck")))
    return store.read(spark, path, schema=QUEUE_SCHEMA)


_LOG_OUT = T.StructType([f for f in schemas.WIRE_MESSAGES.fields if f.name != "exchange"])
_DEDUP_TABLE = T.StructType(
    [*_LOG_OUT.fields, T.StructField("date", T.DateType()), T.StructField("batch_id", T.LongType())]
)


def first_copies_of_batch(batch: DataFrame) -> DataFrame:
    """One row per distinct (routing_key, body) of a batch: the copy with the smallest log offset."""
    first = batch.groupBy("routing_key", "body").agg(F.min_by(F.struct(*LOG_COLUMNS), F.col("log_offset")).alias("_r"))
    return first.select("_r.*")


def not_seen(firsts: DataFrame, seen: DataFrame, horizon_s: int) -> DataFrame:
    """The first copies with no earlier copy in ``seen`` within ``horizon_s`` seconds before them."""
    window_start = timecols.add_seconds(F.col("f.received_at"), -horizon_s)
    cond = (
        (F.col("f.routing_key") == F.col("s.routing_key"))
        & (F.col("f.body") == F.col("s.body"))
        & (F.col("s.received_at") >= window_start)
    )
    return firsts.alias("f").join(seen.alias("s"), cond, "left_anti").select("f.*")


def stream_dedup_redeliveries(
    spark: SparkSession, source: str, horizon: str = "2 hours", max_files_per_trigger: int | None = None
) -> DataFrame:
    """The log stream with redelivered and replayed copies dropped; returns the stored rows.

    Two rows are copies when routing key and body are equal.  Each micro-batch
    is reduced to its first copies (smallest log offset), which are kept unless
    an earlier copy was stored within ``horizon`` of arrival time before them.
    The stored rows are the job's memory: each batch reads only the date
    partitions that ``horizon`` reaches back into, so the state it consults
    stays bounded, and it survives restarts with the table.  Rows are written
    partitioned by date and batch id with dynamic partition overwrite, and a
    batch never consults its own earlier attempt, so a replayed batch writes
    the same rows again.
    """
    checkpoint_root(spark)
    horizon_s = timecols.duration_seconds(horizon)
    path = runner.job_dir(spark, source, "dedup", "out")

    def write(batch: DataFrame, batch_id: int) -> None:
        earliest = batch.agg(F.min("received_at")).first()[0]
        if earliest is None:
            return
        firsts = first_copies_of_batch(batch.select(*LOG_COLUMNS))
        if store.exists(spark, path):
            reach = earliest - timedelta(seconds=horizon_s)
            seen = store.read(spark, path, schema=_DEDUP_TABLE).where(
                (F.col("date") >= F.lit(reach.date())) & (F.col("batch_id") < F.lit(batch_id))
            )
            firsts = not_seen(firsts, seen.select("routing_key", "body", "received_at"), horizon_s)
        rows = firsts.withColumn("date", timecols.utc_day(F.col("received_at"))).withColumn(
            "batch_id", F.lit(batch_id).cast("long")
        )
        store.replace_partitions(rows, path, ["date", "batch_id"])

    query = (
        runner.log_stream(spark, source, max_files_per_trigger)
        .writeStream.foreachBatch(write)
        .option("checkpointLocation", runner.job_dir(spark, source, "dedup", "_ck"))
        .trigger(availableNow=True)
        .start()
    )
    runner.run_to_end(query)
    if not store.exists(spark, path):
        return spark.createDataFrame([], _LOG_OUT).select(*LOG_COLUMNS)
    return store.read(spark, path, schema=_DEDUP_TABLE).select(*LOG_COLUMNS)
