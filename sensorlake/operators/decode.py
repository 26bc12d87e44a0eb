"""Decode and validate wire messages into typed readings.

Every log row is judged once: it either becomes a reading with typed fields
and both times in UTC, or it is rejected with the first failed check, in this
order:

1. ``bad_type``: the routing key is not exactly ``<lane>.<type>`` of the known
   lanes and types.
2. ``malformed_json``: the body is not one JSON object.  Single quotes are
   accepted and unknown fields ignored.
3. ``bad_sender``: ``sender_no`` is not a number or numeric string.  Fractions
   truncate toward zero.
4. ``bad_area``: ``area`` is not one of the known areas.
5. ``bad_value``: ``value`` is missing, null, non-numeric, NaN or infinite.
6. ``bad_timestamp``: a time array lacks six leading integers forming a real
   date and time.  Times are read on the clock of the area's configured zone.

The work is one ``from_json`` per row plus a broadcast lookup of at most one
zone per known area; there is no shuffle, so it runs as a narrow stage in batch
and unchanged inside a streaming query.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorlake import config
from sensorlake.functions import wire

MESSAGE_COLUMNS = ("log_offset", "feed", "exchange", "routing_key", "body", "received_at")
DECODED_COLUMNS = ("lane", "sensor_type", "sender_no", "area", "value", "created_timestamp", "event_timestamp")


def lane_keys(lane: str, types: Sequence[str] = config.SENSOR_TYPES) -> list[str]:
    """The routing keys that can carry a valid reading of ``lane``."""
    return [f"{lane}.{t}" for t in types]


def zone_lookup(feed_config: DataFrame, areas: Sequence[str] | None = config.AREAS) -> DataFrame:
    """One row per configured area: ``_zone_area``, ``_zone``.

    With ``areas`` given the result holds at most ``len(areas)`` rows, a bound
    that makes it safe to broadcast.  When an area is configured twice the
    smallest non-null zone name wins, so the choice is deterministic.
    """
    cfg = feed_config.where(F.col("area").isNotNull())
    if areas is not None:
        cfg = cfg.where(F.col("area").isin(list(areas)))
    return cfg.groupBy(F.col("area").alias("_zone_area")).agg(F.min("source_zone").alias("_zone"))


def with_zone(df: DataFrame, area: Column, feed_config: DataFrame, areas: Sequence[str] | None = config.AREAS) -> DataFrame:
    """Add ``_zone``, the configured zone of ``area`` or UTC when there is none."""
    lookup = zone_lookup(feed_config, areas)
    if areas is not None:
        lookup = F.broadcast(lookup)
    joined = df.join(lookup, area == F.col("_zone_area"), "left")
    return joined.withColumn("_zone", F.coalesce(F.col("_zone"), F.lit(config.DEFAULT_ZONE))).drop("_zone_area")


def with_time_parts(parsed: DataFrame) -> DataFrame:
    """Add ``_created_parts`` and ``_event_parts``, the integers of both times of the parsed body ``_p``."""
    return parsed.withColumns({f"_{t}_parts": wire.time_parts(F.col(f"_p.{t}_timestamp")) for t in ("created", "event")})


def judge_messages(
    messages: DataFrame,
    feed_config: DataFrame,
    areas: Sequence[str] = config.AREAS,
    types: Sequence[str] = config.SENSOR_TYPES,
    lanes: Sequence[str] = config.LANES,
    on_error: str = "reject",
    area_aliases: Mapping[str, str] | None = None,
    carried: Sequence[str] = (),
    event_clock: bool = False,
) -> DataFrame:
    """All message columns, the decoded reading and ``reject_reason``.

    Valid rows have a null ``reject_reason``; on rejected rows every decoded
    column is null.  The accepted areas, types and lanes are parameters.  With
    ``on_error="fail"`` the first rejected row stops the job instead.
    ``area_aliases`` names areas by which others are known.  Columns named in
    ``carried`` are kept beside the message columns.  ``event_clock`` adds a
    column of that name: the send time as the producer's clock showed it.
    """
    if on_error not in ("reject", "fail"):
        raise ValueError(f"on_error is 'reject' or 'fail', not {on_error!r}")
    p = F.col("_p")
    area = p["area"]
    if area_aliases:
        area = F.coalesce(F.create_map(*(F.lit(x) for pair in area_aliases.items() for x in pair))[area], area)
    kept = (*MESSAGE_COLUMNS, *carried)
    df = wire.with_parsed_body(messages).withColumn("_area_raw", area)
    # In columns of their own, the texts are read once, however often the checks use them.
    df = with_time_parts(df).withColumns({"_sender_number": wire.to_number(p["sender_no"]), "_value_number": wire.to_number(p["value"])})
    if event_clock:
        df = df.withColumn("event_clock", wire.wall_clock(F.col("_event_parts")))
        kept = (*kept, "event_clock")
    df = with_zone(df, F.col("_area_raw"), feed_config, areas)
    words = wire.key_words(F.col("routing_key"))
    sender = wire.truncated(F.col("_sender_number"))
    value = wire.finite(F.col("_value_number"))
    zone = F.col("_zone")
    created = wire.instant_in_zone(F.col("_created_parts"), zone)
    event = wire.instant_in_zone(F.col("_event_parts"), zone)
    df = df.select(
        *kept,
        F.get(words, 0).alias("_lane"),
        F.get(words, 1).alias("_type"),
        sender.alias("_sender"),
        F.col("_area_raw"),
        value.alias("_value"),
        created.alias("_created"),
        event.alias("_event"),
        wire.valid_key(F.col("routing_key"), lanes, types).alias("_key_ok"),
        p.isNotNull().alias("_obj_ok"),
    )
    reason = (
        F.when(~F.col("_key_ok"), F.lit("bad_type"))
        .when(~F.col("_obj_ok"), F.lit("malformed_json"))
        .when(F.col("_sender").isNull(), F.lit("bad_sender"))
        .when(~F.coalesce(F.col("_area_raw").isin(list(areas)), F.lit(False)), F.lit("bad_area"))
        .when(F.col("_value").isNull(), F.lit("bad_value"))
        .when(F.col("_created").isNull() | F.col("_event").isNull(), F.lit("bad_timestamp"))
    )
    if on_error == "fail":
        message = F.concat_ws(" ", F.lit("rejected message"), F.col("log_offset"), reason, F.col("body"))
        reason = F.when(reason.isNotNull(), F.raise_error(message).cast("string"))
    ok = reason.isNull()
    decoded = F.struct(
        F.when(ok, F.col("_lane")).alias("lane"),
        F.when(ok, F.col("_type")).alias("sensor_type"),
        F.when(ok, F.col("_sender")).alias("sender_no"),
        F.when(ok, F.col("_area_raw")).alias("area"),
        F.when(ok, F.col("_value")).alias("value"),
        F.when(ok, F.col("_created")).alias("created_timestamp"),
        F.when(ok, F.col("_event")).alias("event_timestamp"),
        reason.alias("reject_reason"),
    )
    # The decoded columns come out of a generator so that later filters on
    # them (such as "valid rows only") stay above it instead of being pushed
    # down and re-evaluating the whole decoder inside the filter.
    return df.select(*kept, F.inline(F.array(decoded)))


def valid(judged: DataFrame) -> DataFrame:
    """The readings that passed every check."""
    return judged.where(F.col("reject_reason").isNull())


def rejected(judged: DataFrame) -> DataFrame:
    """The log rows that failed a check."""
    return judged.where(F.col("reject_reason").isNotNull())


def validate_readings(judged: DataFrame) -> DataFrame:
    """One row per log row: ``log_offset``, the decoded reading and ``reject_reason``."""
    return judged.select("log_offset", *DECODED_COLUMNS, "reject_reason")


def decode_ontime(judged: DataFrame) -> DataFrame:
    """Valid on-time readings as the on-time job needs them: sender, value, measurement time."""
    return valid(judged).where(F.col("lane") == "ontime").select(
        "log_offset", "sensor_type", "sender_no", "value", "created_timestamp"
    )


def decode_full(judged: DataFrame) -> DataFrame:
    """Valid readings of both lanes with all five fields, both times in UTC."""
    return valid(judged).select("log_offset", *DECODED_COLUMNS)


def decode_point(judged: DataFrame) -> DataFrame:
    """One time-series point per valid reading, stamped with its send time."""
    return valid(judged).select(
        "log_offset",
        F.struct(F.col("sender_no").alias("sender_no"), F.col("sensor_type").alias("type")).alias("metadata"),
        F.col("event_timestamp").alias("timestamp"),
        F.col("value").cast("double").alias("value"),
    )


def sender_values(judged: DataFrame) -> DataFrame:
    """Valid on-time readings reduced to type, sender and value before aggregating."""
    return valid(judged).where(F.col("lane") == "ontime").select("log_offset", "sensor_type", "sender_no", "value")


def parsed_objects(messages: DataFrame) -> DataFrame:
    """Log rows whose body is one JSON object, with the parsed body in ``_p``."""
    df = wire.with_parsed_body(messages)
    return df.where(F.col("_p").isNotNull())


def extract_value(messages: DataFrame) -> DataFrame:
    """The value of every JSON-object body as a finite double, else null."""
    df = parsed_objects(messages)
    return df.select("log_offset", wire.to_finite_double(F.col("_p.value")).alias("value"))


def extract_fields(messages: DataFrame) -> DataFrame:
    """Value, sender and both time arrays of every JSON-object body, times left as arrays."""
    df = parsed_objects(messages)
    return df.select(
        "log_offset",
        wire.to_finite_double(F.col("_p.value")).alias("value"),
        wire.to_sender(F.col("_p.sender_no")).alias("sender_no"),
        wire.integer_array(F.col("_p.created_timestamp")).alias("created_timestamp"),
        wire.integer_array(F.col("_p.event_timestamp")).alias("event_timestamp"),
    )


def time_parts_to_timestamp(messages: DataFrame) -> DataFrame:
    """Wall-clock TIMESTAMP_NTZ of both time arrays of every JSON-object body."""
    df = with_time_parts(parsed_objects(messages))
    return df.select(
        "log_offset",
        wire.wall_clock(F.col("_created_parts")).alias("created_wall"),
        wire.wall_clock(F.col("_event_parts")).alias("event_wall"),
    )


def normalize_utc(messages: DataFrame, feed_config: DataFrame) -> DataFrame:
    """Both wall clocks of every JSON-object body as UTC instants, read in the body area's zone."""
    df = with_time_parts(parsed_objects(messages)).withColumn("area", F.col("_p.area"))
    df = with_zone(df, F.col("area"), feed_config, areas=None)
    zone = F.col("_zone")
    return df.select(
        "log_offset",
        "area",
        wire.instant_in_zone(F.col("_created_parts"), zone).alias("created_utc"),
        wire.instant_in_zone(F.col("_event_parts"), zone).alias("event_utc"),
    )


def time_parts_to_iso(judged: DataFrame) -> DataFrame:
    """Both times of every valid reading as ISO 8601 text in UTC (``+0000``).  Needs a UTC session."""
    fmt = "yyyy-MM-dd'T'HH:mm:ssxx"
    return valid(judged).select(
        "log_offset",
        F.date_format("created_timestamp", fmt).alias("created_iso"),
        F.date_format("event_timestamp", fmt).alias("event_iso"),
    )


def format_payload(judged: DataFrame, feed_config: DataFrame) -> DataFrame:
    """Every valid reading re-encoded as canonical double-quoted JSON, times on the area's clock."""
    df = with_zone(valid(judged), F.col("area"), feed_config)
    zone = F.col("_zone")
    return df.select(
        "log_offset",
        wire.format_body(
            F.col("sender_no"),
            F.col("area"),
            F.col("value"),
            wire.timestamp_to_parts(F.col("created_timestamp"), zone),
            wire.timestamp_to_parts(F.col("event_timestamp"), zone),
        ).alias("body"),
    )
