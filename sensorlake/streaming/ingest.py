"""Ingest: judge every log row once, for all streaming jobs.

One streaming query decodes and judges the message log and appends each row,
valid or rejected, to the *judged log*: a parquet table written through an
exactly-once file sink and partitioned by ``outcome`` (``ontime``, ``late``
or ``rejected``) and UTC arrival ``date``.  Rejected rows keep their original
text and reason: the ``outcome=rejected`` partitions are the quarantine.
Valid rows keep their decoded fields and message keys but not the body text,
which the raw log already holds.

The jobs downstream (hourly points, late capture, raw archive, alerts, last
value) stream from the judged log instead of decoding the raw log again, and
read only the outcome partitions they need.  Running the ingest before a job
is cheap when it is up to date: it finds no new log files and stops.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sensorlake.functions import timecols
from sensorlake.operators import decode
from sensorlake.sources import store, tables
from sensorlake.streaming import runner

JUDGED = T.StructType(
    [
        T.StructField("log_offset", T.LongType()),
        T.StructField("feed", T.StringType()),
        T.StructField("exchange", T.StringType()),
        T.StructField("routing_key", T.StringType()),
        T.StructField("body", T.StringType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("lane", T.StringType()),
        T.StructField("sensor_type", T.StringType()),
        T.StructField("sender_no", T.IntegerType()),
        T.StructField("area", T.StringType()),
        T.StructField("value", T.DoubleType()),
        T.StructField("created_timestamp", T.TimestampType()),
        T.StructField("event_timestamp", T.TimestampType()),
        T.StructField("reject_reason", T.StringType()),
        T.StructField("outcome", T.StringType()),
        T.StructField("date", T.DateType()),
    ]
)
QUARANTINE_COLUMNS = ("log_offset", "feed", "routing_key", "body", "received_at", "reject_reason")


# Most files that one batch writes per outcome and day.
FILES = 8


def judged_path(spark: SparkSession, source: str) -> str:
    return runner.job_dir(spark, source, "ingest", "judged")


def ingest(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> str:
    """Bring the judged log up to date with the message log; return its path."""
    log = tables.spread(runner.log_stream(spark, source, max_files_per_trigger))
    judged = decode.judge_messages(log, tables.feed_config(spark, source))
    outcome = F.coalesce(F.col("lane"), F.lit("rejected"))
    # Valid rows are kept as decoded fields; the raw text stays in the log and
    # is stored again only for rejected rows, which the quarantine must show.
    body = F.when(F.col("reject_reason").isNotNull(), F.col("body"))
    rows = (
        judged.withColumn("body", body)
        .withColumn("outcome", outcome)
        .withColumn("date", timecols.utc_day(F.col("received_at")))
    )
    # A day's rows of one outcome meet in a few tasks, so a batch writes few files however many tasks decode it.
    rows = rows.repartition("outcome", "date", F.pmod("log_offset", F.lit(FILES)))
    path = judged_path(spark, source)
    runner.run_to_end(
        runner.file_sink(rows, path, runner.job_dir(spark, source, "ingest", "_ck"), ("outcome", "date"))
    )
    return path


def judged_stream(
    spark: SparkSession, source: str, outcomes: tuple[str, ...], max_files_per_trigger: int | None = None
) -> DataFrame:
    """The judged log as a stream, limited to the given outcomes.

    The sink's log lists only committed files, so a reader never sees a
    partial or replayed batch.
    """
    path = judged_path(spark, source)
    reader = spark.readStream.schema(JUDGED)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    stream = reader.parquet(path)
    return stream.where(F.col("outcome").isin(list(outcomes)))


def quarantine(spark: SparkSession, source: str) -> DataFrame:
    """The rejected log rows with their reasons, as stored by the ingest."""
    judged = store.read(spark, judged_path(spark, source), schema=JUDGED)
    return judged.where(F.col("outcome") == "rejected").select(*QUARANTINE_COLUMNS)
