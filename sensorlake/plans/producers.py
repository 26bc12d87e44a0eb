"""Checks on what producers send: their clocks, and the fields of their messages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorlake.functions import timecols, wire
from sensorlake.operators import decode
from sensorlake.session import use_utc
from sensorlake.sources import tables

_QUARTER_MICROS = 15 * 60 * 1_000_000


def producer_clock_check(spark: SparkSession, source: str) -> DataFrame:
    """How far each area's producer clocks run ahead of UTC, per day, beside the configured zone.

    A reading's offset is its send time as the producer's clock showed it less
    its arrival, to the nearest quarter of an hour.  ``offset_min`` is the
    day's most frequent offset in minutes; of equally frequent ones, the
    nearest to 0, then the negative one.  ``n_agree`` of ``n`` readings have
    it.  ``configured_min`` is what the area's zone says at the day's start.  A
    wrong zone shifts all statistics of an area, and shows here as two
    different numbers.
    """
    use_utc(spark)
    feed_config = tables.feed_config(spark, source)
    readings = decode.valid(decode.judge_messages(tables.wire_messages(spark, source), feed_config, event_clock=True))
    # In a UTC session the cast takes the clock's time as if it were UTC.
    ahead = F.unix_micros(F.col("event_clock").cast("timestamp")) - F.unix_micros("received_at") + F.lit(_QUARTER_MICROS // 2)
    quarters = (ahead - F.pmod(ahead, F.lit(_QUARTER_MICROS))) / F.lit(_QUARTER_MICROS)
    offsets = readings.groupBy("area", timecols.utc_day(F.col("received_at")).alias("day"), (quarters.cast("long") * 15).alias("offset_min"))
    offsets = offsets.agg(F.count(F.lit(1)).alias("n"))
    best = F.max(F.struct("n", -F.abs("offset_min"), -F.col("offset_min"), "offset_min"))
    days = decode.with_zone(offsets.groupBy("area", "day").agg(F.sum("n").alias("n"), best.alias("best")), F.col("area"), feed_config)
    start = timecols.day_start(F.col("day"))
    configured = timecols.seconds_between(F.from_utc_timestamp(start, F.col("_zone")), start) / 60
    return days.select("area", "day", "n", "best.offset_min", F.col("best.n").alias("n_agree"), configured.cast("long").alias("configured_min"))


# JSON types by the names that variant values have.
_JSON_TYPES = {"STRING": "string", "BOOLEAN": "boolean", "VOID": "null", "ARRAY": "array", "OBJECT": "object"}


def payload_field_inventory(spark: SparkSession, source: str) -> DataFrame:
    """Every field that message bodies carry, with its JSON type, per feed.

    All bodies that are one JSON object count, whatever their routing key and
    values, and no list of expected fields is used, so a changed producer shows
    at its first message.  Each field and type has its number of messages and
    the first and last arrival.  Names are exact; of a name given twice in one
    body, the last one counts.
    """
    use_utc(spark)
    # Of equal names in an object the last is kept; without this, such a body could not be read.
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    objects = decode.parsed_objects(tables.wire_messages(spark, source))
    fields = objects.select("feed", "received_at", F.from_json("body", "variant", wire.JSON_OPTIONS).alias("fields"))
    named = fields.lateralJoin(spark.tvf.variant_explode(F.col("fields").outer()))
    kind = F.regexp_extract(F.schema_of_variant("value"), "^[A-Z]+", 0)
    names = F.create_map(*(F.lit(x) for pair in _JSON_TYPES.items() for x in pair))
    found = named.groupBy("feed", F.col("key").alias("field"), F.coalesce(F.try_element_at(names, kind), F.lit("number")).alias("json_type"))
    return found.agg(F.count(F.lit(1)).alias("n_rows"), F.min("received_at").alias("first_seen"), F.max("received_at").alias("last_seen"))
