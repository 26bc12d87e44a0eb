"""Decoding queries: the judged log and its projections."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sensorlake.operators import decode
from sensorlake.plans.common import judged_log
from sensorlake.plans.judged_sql import with_readings
from sensorlake.session import use_utc
from sensorlake.sources import tables


# Decoding projections over the judged log (DuckDB).
DECODE_ONTIME_SQL = with_readings(
    "SELECT log_offset, sensor_type, sender_no, value, created_timestamp FROM valid_readings WHERE lane = 'ontime'"
)
DECODE_FULL_SQL = with_readings(
    "SELECT log_offset, lane, sensor_type, sender_no, area, value, created_timestamp, event_timestamp FROM valid_readings"
)
DECODE_POINT_SQL = with_readings(
    "SELECT log_offset, {'sender_no': sender_no, 'type': sensor_type} AS metadata, event_timestamp AS timestamp, value "
    "FROM valid_readings"
)
SENDER_VALUES_SQL = with_readings(
    "SELECT log_offset, sensor_type, sender_no, value FROM valid_readings WHERE lane = 'ontime'"
)
EXTRACT_VALUE_SQL = with_readings("""
SELECT log_offset, CASE WHEN NOT isnan(value_d) AND NOT isinf(value_d) THEN value_d END AS value
FROM parsed WHERE obj_ok
""")
EXTRACT_FIELDS_SQL = with_readings("""
SELECT log_offset,
       CASE WHEN NOT isnan(value_d) AND NOT isinf(value_d) THEN value_d END AS value,
       CASE WHEN NOT isnan(sender_d) AND NOT isinf(sender_d) AND trunc(sender_d) BETWEEN -2147483648 AND 2147483647
            THEN CAST(trunc(sender_d) AS INTEGER) END AS sender_no,
       CASE WHEN json_type(c_arr) = 'ARRAY' AND coalesce(list_bool_and(list_transform(range(CAST(json_array_length(c_arr) AS BIGINT)),
                 lambda i: json_type(c_arr, '$[' || i || ']') IN ('BIGINT', 'UBIGINT'))), true)
            THEN CAST(c_arr AS INTEGER[]) END AS created_timestamp,
       CASE WHEN json_type(e_arr) = 'ARRAY' AND coalesce(list_bool_and(list_transform(range(CAST(json_array_length(e_arr) AS BIGINT)),
                 lambda i: json_type(e_arr, '$[' || i || ']') IN ('BIGINT', 'UBIGINT'))), true)
            THEN CAST(e_arr AS INTEGER[]) END AS event_timestamp
FROM parsed WHERE obj_ok
""")
TIME_PARTS_TO_TIMESTAMP_SQL = with_readings(
    "SELECT log_offset, c_wall AS created_wall, e_wall AS event_wall FROM timed WHERE obj_ok"
)
NORMALIZE_UTC_SQL = with_readings("""
, zones AS (SELECT area, min(source_zone) AS zone FROM feed_config WHERE area IS NOT NULL GROUP BY area),
t AS (SELECT *, json_extract_string(j, '$.area') AS body_area FROM timed WHERE obj_ok)
SELECT t.log_offset, t.body_area AS area,
       CAST(timezone('UTC', timezone(coalesce(z.zone, 'UTC'), t.c_wall)) AS TIMESTAMP) AS created_utc,
       CAST(timezone('UTC', timezone(coalesce(z.zone, 'UTC'), t.e_wall)) AS TIMESTAMP) AS event_utc
FROM t LEFT JOIN zones z ON z.area = t.body_area
""")
TIME_PARTS_TO_ISO_SQL = with_readings("""
SELECT log_offset, strftime(created_timestamp, '%Y-%m-%dT%H:%M:%S+0000') AS created_iso,
       strftime(event_timestamp, '%Y-%m-%dT%H:%M:%S+0000') AS event_iso
FROM valid_readings
""")


def validate_readings(spark: SparkSession, source: str) -> DataFrame:
    """Every log row decoded into a typed reading, or the reason it is rejected."""
    return decode.validate_readings(judged_log(spark, source))


def decode_ontime(spark: SparkSession, source: str) -> DataFrame:
    """On-time lines decoded into type, sender, value and measurement time."""
    return decode.decode_ontime(judged_log(spark, source))


def decode_full(spark: SparkSession, source: str) -> DataFrame:
    """Lines of both lanes decoded into all five reading fields, times in UTC."""
    return decode.decode_full(judged_log(spark, source))


def decode_point(spark: SparkSession, source: str) -> DataFrame:
    """One time-series point per valid reading, stamped with its send time."""
    return decode.decode_point(judged_log(spark, source))


def sender_values(spark: SparkSession, source: str) -> DataFrame:
    """Valid on-time readings reduced to type, sender and value."""
    return decode.sender_values(judged_log(spark, source))


def extract_value(spark: SparkSession, source: str) -> DataFrame:
    """The measured value of each JSON line, as the smoke example prints it."""
    return decode.extract_value(tables.wire_messages(spark, source))


def extract_fields(spark: SparkSession, source: str) -> DataFrame:
    """Value, sender and both time arrays of each JSON line."""
    return decode.extract_fields(tables.wire_messages(spark, source))


def time_parts_to_timestamp(spark: SparkSession, source: str) -> DataFrame:
    """Each body's time arrays as wall-clock timestamps with no zone."""
    use_utc(spark)
    return decode.time_parts_to_timestamp(tables.wire_messages(spark, source))


def normalize_utc(spark: SparkSession, source: str) -> DataFrame:
    """Each body's wall clocks as UTC instants, read in its area's configured zone."""
    use_utc(spark)
    return decode.normalize_utc(tables.wire_messages(spark, source), tables.feed_config(spark, source))


def time_parts_to_iso(spark: SparkSession, source: str) -> DataFrame:
    """Both times of every valid reading as ISO 8601 text with a UTC offset."""
    return decode.time_parts_to_iso(judged_log(spark, source))


def format_payload(spark: SparkSession, source: str) -> DataFrame:
    """Every valid reading re-encoded as canonical double-quoted JSON."""
    return decode.format_payload(judged_log(spark, source), tables.feed_config(spark, source))
