"""The decoder against the rules applied row by row, hand-written cases and edge cases."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from sensorlake.functions import wire
from sensorlake.operators import decode
from sensorlake.plans import readings
from sensorlake.sources import tables
from tests import brute

UTC = dt.timezone.utc
COLS = ["log_offset", "lane", "sensor_type", "sender_no", "area", "value", "created_timestamp", "event_timestamp", "reject_reason"]


def _key(r):
    return tuple((c, r[c]) for c in COLS)


@pytest.mark.parametrize("folder", ["small", "odd"])
def test_validate_matches_row_by_row_rules(spark, request, folder):
    path = request.getfixturevalue(folder)
    got = sorted((_key(r.asDict()) for r in readings.validate_readings(spark, path).collect()), key=repr)
    want = sorted((_key(r) for r in brute.judged_log(path)), key=repr)
    assert len(got) == len(want)
    assert got == want


def _messages(spark, rows):
    # Made-up messages for the test, in the wire format sensors send.
    data = [(i, "relay-a", "all_sensors", rk, body, dt.datetime(2024, 1, 1, 12, tzinfo=UTC)) for i, (rk, body) in enumerate(rows)]
    return spark.createDataFrame(data, "log_offset long, feed string, exchange string, routing_key string, body string, received_at timestamp")


def _config(spark, zone_d="Europe/Athens"):
    rows = [("relay-a", "A", "h", 1, "UTC"), ("relay-d", "D", "h", 1, zone_d), ("spare", None, "h", 1, None)]
    return spark.createDataFrame(rows, "feed string, area string, host string, port int, source_zone string")


GOOD = '{"sender_no":0,"area":"A","value":20.0,"created_timestamp":[2024,1,1,10,0,0,0,1,0],"event_timestamp":[2024,1,1,10,0,0,0,1,0]}'


def _variant(**changes):
    import json

    obj = json.loads(GOOD)
    obj.update(changes)
    return json.dumps(obj)


EDGE_CASES = [
    ("ontime.temp", GOOD, None),
    ("ontime.temp", _variant(value="21.5", sender_no="3"), None),
    ("ontime.temp", _variant(sender_no=3.9), None),
    ("ontime.temp", _variant(extra="x"), None),
    ("ontime.temp", GOOD.replace('"', "'"), None),
    ("ontime.temp", "{'sender_no': 0, 'area': 'A', 'value': 20.0, 'note': \"it's fine\", 'created_timestamp': [2024, 1, 1, 10, 0, 0, 0, 1, 0], 'event_timestamp': [2024, 1, 1, 10, 0, 0, 0, 1, 0]}", None),
    ("ontime.temp", GOOD[:40], "malformed_json"),
    ("ontime.temp", "", "malformed_json"),
    ("ontime.temp", "[1, 2]", "malformed_json"),
    ("ontime.temp", _variant(value=None), "bad_value"),
    ("ontime.temp", _variant(value="abc"), "bad_value"),
    ("ontime.temp", GOOD.replace("20.0", "NaN"), "bad_value"),
    ("ontime.temp", GOOD.replace("20.0", "-Infinity"), "bad_value"),
    ("ontime.temp", _variant(sender_no="x"), "bad_sender"),
    ("ontime.temp", _variant(sender_no=True), "bad_sender"),
    ("ontime.temp", _variant(created_timestamp=[2024, 1, 1]), "bad_timestamp"),
    ("ontime.temp", _variant(created_timestamp=[2024, 2, 30, 10, 0, 0, 0, 1, 0]), "bad_timestamp"),
    ("ontime.temp", _variant(created_timestamp="x"), "bad_timestamp"),
    ("ontime.temp", _variant(event_timestamp=[2024, "1", 1, 10, 0, 0]), "bad_timestamp"),
    ("ontime.temp", _variant(area="E"), "bad_area"),
    ("ontime.temp", _variant(area="a"), "bad_area"),
    ("ontime.co2", GOOD, "bad_type"),
    ("late.temp.A", GOOD, "bad_type"),
    ("", GOOD, "bad_type"),
    ("ontime.temp", _variant(sender_no="x", area="E"), "bad_sender"),
]


def test_edge_cases(spark):
    msgs = _messages(spark, [(rk, body) for rk, body, _ in EDGE_CASES])
    got = {r.log_offset: r for r in decode.judge_messages(msgs, _config(spark)).collect()}
    for i, (rk, body, reason) in enumerate(EDGE_CASES):
        assert got[i].reject_reason == reason, (rk, body)
        if reason is None:
            assert got[i].value in (20.0, 21.5)
            assert got[i].sender_no in (0, 3)
        else:
            assert got[i].value is None and got[i].sender_no is None and got[i].created_timestamp is None


def test_zone_and_fields(spark):
    body = '{"sender_no":4,"area":"D","value":25,"created_timestamp":[2025,2,3,12,0,0,0,34,0],"event_timestamp":[2025,2,3,12,30,0,0,34,0]}'
    msgs = _messages(spark, [("late.aqi", body)])
    r = decode.judge_messages(msgs, _config(spark)).first()
    assert (r.lane, r.sensor_type, r.sender_no, r.area, r.value) == ("late", "aqi", 4, "D", 25.0)
    assert r.created_timestamp == dt.datetime(2025, 2, 3, 10, 0)
    assert r.event_timestamp == dt.datetime(2025, 2, 3, 10, 30)


def test_no_input_keeps_schema(spark):
    msgs = _messages(spark, [])
    out = decode.validate_readings(decode.judge_messages(msgs, _config(spark)))
    assert out.count() == 0
    assert out.columns == COLS


def test_extract_fields(spark, small):
    got = {r.log_offset: r for r in readings.extract_fields(spark, small).collect()}
    for row in brute.table(small, "wire_messages"):
        obj = brute.load_object(row["body"])
        if obj is None:
            assert row["log_offset"] not in got
            continue
        r = got[row["log_offset"]]
        assert r.value == brute.number(obj.get("value"))
        assert r.sender_no == brute.sender(obj.get("sender_no"))
        arr = obj.get("created_timestamp")
        ints = isinstance(arr, list) and all(isinstance(x, int) and not isinstance(x, bool) for x in arr)
        assert r.created_timestamp == (arr if ints else None)


def test_time_parts_to_timestamp_and_iso(spark, small):
    walls = {r.log_offset: r for r in readings.time_parts_to_timestamp(spark, small).collect()}
    for row in brute.table(small, "wire_messages"):
        obj = brute.load_object(row["body"])
        if obj is not None:
            assert walls[row["log_offset"]].created_wall == brute.wall(obj.get("created_timestamp"))
    iso = readings.time_parts_to_iso(spark, small).first()
    assert iso.created_iso.endswith("+0000") and iso.created_iso[10] == "T" and len(iso.created_iso) == 24


def test_format_payload_round_trip(spark, small):
    judged = decode.judge_messages(tables.wire_messages(spark, small), tables.feed_config(spark, small))
    encoded = decode.format_payload(judged, tables.feed_config(spark, small))
    original = decode.valid(judged).select("log_offset", "routing_key").distinct()
    again = encoded.join(original, "log_offset").select(
        "log_offset", "routing_key", "body", F.lit("f").alias("feed"), F.lit("x").alias("exchange"),
        F.current_timestamp().alias("received_at"),
    )
    rejudged = decode.judge_messages(again, tables.feed_config(spark, small))
    cols = ["log_offset", "sender_no", "area", "value", "created_timestamp", "event_timestamp"]
    a = decode.valid(judged).select(*cols).distinct()
    b = decode.valid(rejudged).select(*cols).distinct()
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    assert "'" not in "".join(r.body for r in encoded.collect())


def test_domains_are_parameters(spark):
    body = GOOD.replace('"A"', '"E"')
    msgs = _messages(spark, [("ontime.co2", body), ("ontime.temp", body)])
    default = {r.log_offset: r.reject_reason for r in decode.judge_messages(msgs, _config(spark)).collect()}
    assert default == {0: "bad_type", 1: "bad_area"}
    wider = decode.judge_messages(msgs, _config(spark), areas=("A", "E"), types=("temp", "co2"))
    assert {r.log_offset: r.reject_reason for r in wider.collect()} == {0: None, 1: None}


# Made-up bodies that are nearly one JSON object, and what is wrong with each.
GOOD = '{"sender_no": 1, "area": "A", "value": 2.5, "created_timestamp": [2025,2,3,10,15,0,0,34,0], "event_timestamp": [2025,2,3,10,15,0,0,34,0]}'


@pytest.mark.parametrize(
    ("body", "reason"),
    [
        (GOOD, None),
        (GOOD + "\n", None),
        (" " + GOOD + "\t\r\n", None),
        (GOOD.replace('"', "'"), None),
        (GOOD.replace("2.5", '"2.5"'), None),
        (GOOD.replace("2.5", '"-1e3"'), None),
        (GOOD + GOOD, "malformed_json"),
        (GOOD + ',"x":1', "malformed_json"),
        (GOOD + ", 'x': {'y': 1}", "malformed_json"),
        (GOOD + ',"body":' + GOOD.replace("2.5", "7"), "malformed_json"),
        (GOOD + ' , "end":1', "malformed_json"),
        (GOOD + "," + GOOD, "malformed_json"),
        (GOOD + ",", "malformed_json"),
        (GOOD.replace('"value"', '"diag": {"a": {"b": 1}, "c": [{}, {}]} , "value"'), None),
        (GOOD.replace("}", ', "note": "},{"}'), None),
        (GOOD + "junk}", "malformed_json"),
        (GOOD[:-1], "malformed_json"),
        ("[" + GOOD + "]", "malformed_json"),
        ("", "malformed_json"),
        ("7", "malformed_json"),
        (GOOD.replace("2.5", '"1.5d"'), "bad_value"),
        (GOOD.replace("2.5", '"1.5f"'), "bad_value"),
        (GOOD.replace("2.5", '"0x1p3"'), "bad_value"),
        (GOOD.replace("2.5", "NaN"), "bad_value"),
        (GOOD.replace("[2025,2,3,10,15,0,0,34,0]", '"[2025,2,3,10,15,0]"', 1), "bad_timestamp"),
        (GOOD.replace("[2025,2,3,10,15,0,0,34,0]", '"\\u005b2025,2,3,10,15,0]"', 1), "bad_timestamp"),
        (GOOD.replace("}", ', "note": "[1]"}'), None),
    ],
)
def test_nearly_good_bodies(spark, small, body, reason):
    log = tables.read_table(spark, small, "wire_messages").limit(1)
    messages = log.withColumn("body", F.lit(body)).withColumn("routing_key", F.lit("ontime.temp"))
    row = decode.judge_messages(messages, tables.feed_config(spark, small)).first()
    assert row.reject_reason == reason


def test_fail_on_the_first_rejected_row(spark, small):
    log = tables.read_table(spark, small, "wire_messages").limit(1).withColumn("routing_key", F.lit("ontime.temp"))
    cfg = tables.feed_config(spark, small)
    good = decode.judge_messages(log.withColumn("body", F.lit(GOOD)), cfg, on_error="fail")
    assert decode.valid(good).count() == 1
    bad = decode.judge_messages(log.withColumn("body", F.lit(GOOD[:-1])), cfg, on_error="fail")
    with pytest.raises(Exception, match="malformed_json"):
        decode.valid(bad).select("value").collect()


@pytest.mark.parametrize(
    "body,reason",
    # Bodies made up for this test.
    [
        (GOOD.replace("2.5", "1e999"), "bad_value"),
        (GOOD.replace('"sender_no": 1', '"sender_no": 1e999'), "bad_sender"),
        (GOOD.replace("[2025,2,3,10,15,0,0,34,0]", "[2025,2,3,10,15,99999999999,0,34,0]", 1), "bad_timestamp"),
        (GOOD.replace("[2025,2,3,10,15,0,0,34,0]", "[2025,2,3,10,15,0]", 1), None),
        (GOOD.replace("[2025,2,3,10,15,0,0,34,0]", '[2025,2,3,10,15,0,["]"]]', 1), None),
    ],
)
def test_numbers_beyond_their_types_and_short_arrays(spark, small, body, reason):
    log = tables.read_table(spark, small, "wire_messages").limit(1)
    messages = log.withColumn("body", F.lit(body)).withColumn("routing_key", F.lit("ontime.temp"))
    assert decode.judge_messages(messages, tables.feed_config(spark, small)).first().reject_reason == reason


def test_each_number_and_time_is_read_once(spark, small):
    """Two numbers and two times a row: matched against their patterns once each, not once per check."""
    judged = readings.validate_readings(spark, small)
    plan = judged._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count(wire._DECIMAL) == plan.count(wire._SIX_INTEGERS) == 2
