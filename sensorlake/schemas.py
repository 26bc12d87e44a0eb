"""Declared schemas of the input tables and of the frames passed between jobs.

Tables are always read with these schemas, never inferred, so a stream and a
batch read of the same folder agree and a drifting file fails loudly.
"""

from pyspark.sql import types as T

WIRE_MESSAGES = T.StructType(
    [
        T.StructField("log_offset", T.LongType()),
        T.StructField("feed", T.StringType()),
        T.StructField("exchange", T.StringType()),
        T.StructField("routing_key", T.StringType()),
        T.StructField("body", T.StringType()),
        T.StructField("received_at", T.TimestampType()),
    ]
)

RELAY_FRAMES = T.StructType(
    [
        T.StructField("frame_id", T.LongType()),
        T.StructField("queue", T.StringType()),
        T.StructField("delivery_tag", T.LongType()),
        T.StructField("redelivered", T.BooleanType()),
        T.StructField("payload", T.BinaryType()),
        T.StructField("delivered_at", T.TimestampType()),
    ]
)

DEVICE_SAMPLES = T.StructType(
    [
        T.StructField("sample_id", T.LongType()),
        T.StructField("area", T.StringType()),
        T.StructField("sender_no", T.IntegerType()),
        T.StructField("sensor_type", T.StringType()),
        T.StructField("raw_value", T.DoubleType()),
        T.StructField("measured_at", T.TimestampType()),
        T.StructField("sent_at", T.TimestampType()),
        T.StructField("lane", T.StringType()),
    ]
)

POINT_METADATA = T.StructType(
    [
        T.StructField("sender_no", T.IntegerType()),
        T.StructField("type", T.StringType()),
    ]
)

SERIES_POINTS = T.StructType(
    [
        T.StructField("doc_id", T.StringType()),
        T.StructField("collection", T.StringType()),
        T.StructField("metadata", POINT_METADATA),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("value", T.DoubleType()),
    ]
)

SENSOR_REGISTRY = T.StructType(
    [
        T.StructField("sensor_id", T.LongType()),
        T.StructField("area", T.StringType()),
        T.StructField("sender_no", T.IntegerType()),
        T.StructField("sensor_type", T.StringType()),
        T.StructField("label", T.StringType()),
        T.StructField("interval_s", T.IntegerType()),
        T.StructField("registered_at", T.TimestampType()),
        T.StructField("retired_at", T.TimestampType()),
    ]
)

BINDINGS = T.StructType(
    [
        T.StructField("exchange", T.StringType()),
        T.StructField("exchange_type", T.StringType()),
        T.StructField("binding_key", T.StringType()),
        T.StructField("queue", T.StringType()),
    ]
)

FEED_CONFIG = T.StructType(
    [
        T.StructField("feed", T.StringType()),
        T.StructField("area", T.StringType()),
        T.StructField("host", T.StringType()),
        T.StructField("port", T.IntegerType()),
        T.StructField("source_zone", T.StringType()),
    ]
)

TABLES = {
    "wire_messages": WIRE_MESSAGES,
    "relay_frames": RELAY_FRAMES,
    "device_samples": DEVICE_SAMPLES,
    "series_points": SERIES_POINTS,
    "sensor_registry": SENSOR_REGISTRY,
    "bindings": BINDINGS,
    "feed_config": FEED_CONFIG,
}

# The body of a wire message, every field kept as its raw JSON text so that a
# field of the wrong JSON type never voids the whole record: numbers and
# numeric strings both arrive as text and are converted afterwards.
RAW_BODY = T.StructType(
    [
        T.StructField("sender_no", T.StringType()),
        T.StructField("area", T.StringType()),
        T.StructField("value", T.StringType()),
        T.StructField("created_timestamp", T.StringType()),
        T.StructField("event_timestamp", T.StringType()),
    ]
)
FRAMED_BODY = T.StructType([T.StructField("body", RAW_BODY), T.StructField("end", T.IntegerType())])
LISTED_BODIES = T.ArrayType(T.StructType([T.StructField("area", T.StringType())]))
TIME_FIELDS = ("created_timestamp", "event_timestamp")
TYPED_TIMES = T.StructType([T.StructField("body", T.StructType([T.StructField(name, T.VariantType()) for name in TIME_FIELDS]))])

# A decoded reading, as validate_readings returns it.
READING_COLUMNS = (
    "log_offset",
    "lane",
    "sensor_type",
    "sender_no",
    "area",
    "value",
    "created_timestamp",
    "event_timestamp",
)

# A time-series point, as the store keeps it.
POINT_COLUMNS = ("collection", "metadata", "timestamp", "value")
