"""The wire format of a reading: JSON text in, typed columns out, and back.

A body is one JSON object with ``sender_no``, ``area``, ``value``,
``created_timestamp`` and ``event_timestamp``.  Producers write the two times
as nine-integer arrays ``[year, month, day, hour, minute, second, weekday
(Monday 0), day of year, 0]`` on their local clock, with no offset.  Bodies may
use single quotes, and numbers may arrive as numeric strings.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorlake import config, schemas

# Options for parsing bodies: single quotes and NaN/Infinity literals are accepted.
JSON_OPTIONS = {
    "mode": "PERMISSIVE",
    "allowSingleQuotes": "true",
    "allowNonNumericNumbers": "true",
}

# Raw text of a time array whose first six items are JSON integers.  Spark
# re-renders a nested array as compact JSON, so items are comma separated.
_SIX_INTEGERS = r"^\[-?[0-9]+(,-?[0-9]+){5}[,\]]"
# A decimal number; a cast alone would also take forms such as 1.5d and 0x1p3.
_DECIMAL = r"^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"
# A text value that begins with a bracket: it must not pass for the array it spells.
_QUOTED_ARRAY = r"""["'](\[|\\u005[bB])"""
# The end of an object with more behind it, in the body or after it.
_OBJECT_AND_COMMA = r"\}\s*,"
# Raw text of an array whose items are all JSON integers (or that is empty).
_ALL_INTEGERS = r"^\[(-?[0-9]+(,-?[0-9]+)*)?\]$"


def with_parsed_body(messages: DataFrame, name: str = "_p") -> DataFrame:
    """Add ``name``, a struct of the body's raw field texts, null unless the body is one JSON object.

    The body is parsed as a field of a larger object with a field after it.
    That field is only reached if the body ends where it should, so truncated
    bodies and most text after the object are found out; white space is not.

    Two kinds of body are parsed once more.  Where a comma follows a closing
    brace, the body may be an object with more fields or objects behind it; as
    the first item of an array, it must then be the only one.  And raw texts do
    not tell the array ``[1, 2]`` from the string ``"[1, 2]"``, so bodies with
    such a string are parsed with the times' types kept, and a time that is no
    array becomes null.
    """
    body, framed = F.col("body"), F.col(f"{name}_framed")
    text = F.concat(F.lit('{"body":'), body, F.lit(',"end":1}'))
    listed = F.from_json(F.concat(F.lit("["), body, F.lit(",{}]")), schemas.LISTED_BODIES, JSON_OPTIONS)
    typed = F.from_json(text, schemas.TYPED_TIMES, JSON_OPTIONS)["body"]
    fields = [
        F.when(F.to_json(typed[field]).startswith("["), framed["body"][field]).alias(field)
        if field in schemas.TIME_FIELDS
        else framed["body"][field].alias(field)
        for field in schemas.RAW_BODY.fieldNames()
    ]
    whole = (framed["end"] == 1) & framed["body"].isNotNull() & (~body.rlike(_OBJECT_AND_COMMA) | (F.size(listed) == 2))
    parsed = F.when(whole, F.when(body.rlike(_QUOTED_ARRAY), F.struct(*fields)).otherwise(framed["body"]))
    # In a column of its own the parser runs once, however often its result is used.
    return messages.withColumn(f"{name}_framed", F.from_json(text, schemas.FRAMED_BODY, JSON_OPTIONS)).withColumn(name, parsed).drop(f"{name}_framed")


def to_finite_double(raw: Column) -> Column:
    """A JSON number or numeric string as a finite DOUBLE, else null."""
    return finite(to_number(raw))


def to_sender(raw: Column) -> Column:
    """A JSON number or numeric string as INT, fractions truncated toward zero, else null."""
    return truncated(to_number(raw))


def to_number(raw: Column) -> Column:
    """A JSON number or numeric string as a DOUBLE, infinite when it is too large for one, else null."""
    return F.when(raw.rlike(_DECIMAL), raw.try_cast("double"))


def finite(number: Column) -> Column:
    """The number unless it is infinite."""
    return F.when(F.abs(number) != F.lit(float("inf")), number)


def truncated(number: Column) -> Column:
    """The number truncated toward zero, as INT, or null when that has no room for it."""
    return F.when((number > F.lit(-2147483649.0)) & (number < F.lit(2147483648.0)), number.cast("int"))


def time_parts(raw: Column) -> Column:
    """The first six integers of a raw time array, as ARRAY<INT>, or null.

    Null when the text is not an array whose first six items are JSON integers;
    an item that does not fit an INT is null.  Callers that use several parts
    should put them in a column of their own first, or the text is taken apart
    for each.
    """
    # Splitting at a plain comma needs no regular expression.
    items = F.substring_index(F.replace(F.substr(raw, F.lit(2)), F.lit("]"), F.lit(",")), ",", 6)
    return F.when(raw.rlike(_SIX_INTEGERS), F.split(items, ",").try_cast("array<int>"))


def integer_array(raw: Column) -> Column:
    """A raw JSON array as ARRAY<INT> when every item is an integer, else null."""
    inner = F.regexp_extract(raw, r"^\[(.*)\]$", 1)
    items = F.when(inner == "", F.array().cast("array<int>")).otherwise(
        F.transform(F.split(inner, ","), lambda x: x.try_cast("int"))
    )
    ok = raw.rlike(_ALL_INTEGERS) & F.forall(items, lambda x: x.isNotNull())
    return F.when(ok, items)


def wall_clock(parts: Column) -> Column:
    """TIMESTAMP_NTZ from [year, month, day, hour, minute, second], null if not a real time."""
    y, mo, d, h, mi, s = (F.get(parts, i) for i in range(6))
    ts = F.try_make_timestamp_ntz(y, mo, d, h, mi, s)
    return F.when(F.get(parts, 5).between(0, 59) & y.between(1, 9999), ts)


def instant_in_zone(parts: Column, zone: Column) -> Column:
    """The UTC instant of a wall clock [year .. second] read in ``zone``, or null."""
    y, mo, d, h, mi, s = (F.get(parts, i) for i in range(6))
    ts = F.try_make_timestamp(y, mo, d, h, mi, s, zone)
    return F.when(F.get(parts, 5).between(0, 59) & y.between(1, 9999) & zone.isNotNull(), ts)


def timestamp_to_parts(ts: Column, zone: Column) -> Column:
    """Nine-integer wire array of instant ``ts`` on the clock of ``zone``.

    ``[year, month, day, hour, minute, second, weekday (Monday 0), day of year, 0]``;
    fractions of a second are dropped.
    """
    local = F.from_utc_timestamp(ts, zone)
    return F.array(
        F.year(local),
        F.month(local),
        F.dayofmonth(local),
        F.hour(local),
        F.minute(local),
        F.floor(F.second(local)).cast("int"),
        F.weekday(local),
        F.dayofyear(local),
        F.lit(0),
    )


def format_body(sender_no: Column, area: Column, value: Column, created_parts: Column, event_parts: Column) -> Column:
    """Canonical double-quoted JSON body of a reading."""
    return F.to_json(
        F.struct(
            sender_no.alias("sender_no"),
            area.alias("area"),
            value.alias("value"),
            created_parts.alias("created_timestamp"),
            event_parts.alias("event_timestamp"),
        )
    )


def routing_key(lane: Column, sensor_type: Column) -> Column:
    """``<lane>.<type>``."""
    return F.concat_ws(".", lane, sensor_type)


def key_words(key: Column) -> Column:
    """A routing key split at every '.'; the empty key is one empty word."""
    return F.split(key, r"\.", -1)


def valid_key(key: Column, lanes=config.LANES, types=config.SENSOR_TYPES) -> Column:
    """True when the key is exactly ``<lane>.<type>`` from the given domains."""
    allowed = [f"{lane}.{t}" for lane in lanes for t in types]
    return key.isin(allowed)


def capitalize_first(word: Column) -> Column:
    """The word with its first letter upper case and the rest as given."""
    return F.concat(F.upper(F.substring(word, 1, 1)), F.substr(word, F.lit(2)))


def stat_collection(sensor_type: Column, stat: Column) -> Column:
    """Store collection of a statistic: the type, then the stat capitalised (tempMax)."""
    return F.concat(sensor_type, capitalize_first(F.lower(stat)))


def late_collection(sensor_type: Column) -> Column:
    """Store collection of a type's late rows: 'late', then the type capitalised (lateTemp)."""
    return F.concat(F.lit("late"), capitalize_first(sensor_type))
