"""Randomised checks: topic matching, the decoder on fuzzed bodies, and repartitioning."""

import datetime as dt
import json
import random

from pyspark.sql import functions as F

from sensorlake.operators import aggregate, decode, routing
from sensorlake.sources import tables
from tests import brute

WORDS = ["late", "ontime", "temp", "hum", "A", "", "x.y"]


def test_topic_matching_random(spark):
    rng = random.Random(11)
    pairs = []
    for _ in range(400):
        pattern = ".".join(rng.choice(WORDS + ["*", "#", "#", "*"]) for _ in range(rng.randint(1, 4)))
        key = ".".join(rng.choice(WORDS) for _ in range(rng.randint(1, 4)))
        pairs.append((pattern, key))
    df = spark.createDataFrame(pairs, "pattern string, routing_key string")
    got = df.select(
        "pattern", "routing_key", routing.topic_matches(F.col("routing_key"), routing.topic_regex(F.col("pattern"))).alias("m")
    ).collect()
    for r in got:
        assert r.m == brute.topic_match(r.pattern, r.routing_key), (r.pattern, r.routing_key)


def _random_body(rng):
    # Made-up bodies in the shapes producers and relays emit, valid and broken.
    times = [2025, 2, rng.choice([3, 28, 29, 30]), rng.randint(0, 24), rng.randint(0, 59), rng.choice([0, 59, 60]), 0, 34, 0]
    obj = {
        "sender_no": rng.choice([3, -2, 4.7, "5", "6.5", "x", None, True, 2**40]),
        "area": rng.choice(["A", "B", "C", "D", "E", "a", None, 1]),
        "value": rng.choice([21.5, 0, -3, "7.25", "abc", None, float("nan"), float("inf"), [1]]),
        "created_timestamp": rng.choice([times, times[:3], times[:6], "x", None, [2025, "2", 3, 1, 1, 1]]),
        "event_timestamp": rng.choice([times, [2025, 2, 3, 10, 0, 0, 0, 34, 0]]),
    }
    for k in list(obj):
        if rng.random() < 0.08:
            del obj[k]
    if rng.random() < 0.2:
        obj["note"] = rng.choice(["it's", 'say "hi"', "Kühlraum"])
    text = json.dumps(obj)
    style = rng.random()
    if style < 0.25:
        text = repr(obj).replace("nan", "NaN").replace("inf", "Infinity")
    elif style < 0.3:
        text = text[: rng.randint(0, len(text))]
    return text


def test_decoder_on_fuzzed_bodies(spark, small):
    rng = random.Random(5)
    rows = []
    for i in range(600):
        rows.append((i, "relay-a", "all_sensors", rng.choice(["ontime.temp", "late.aqi", "ontime.co2"]), _random_body(rng),
                     dt.datetime(2025, 2, 3, 12, tzinfo=dt.timezone.utc)))
    msgs = spark.createDataFrame(rows, "log_offset long, feed string, exchange string, routing_key string, body string, received_at timestamp")
    got = {r.log_offset: r for r in decode.judge_messages(msgs, tables.feed_config(spark, small)).collect()}
    zone_of = brute.zones(small)
    for i, _, _, rk, body, _ in rows:
        want = brute.judge({"log_offset": i, "routing_key": rk, "body": body}, zone_of)
        g = got[i]
        assert g.reject_reason == want["reject_reason"], body
        assert (g.sender_no, g.value, g.created_timestamp) == (want["sender_no"], want["value"], want["created_timestamp"]), body


def test_repartitioning_changes_nothing(spark, small):
    log = tables.read_table(spark, small, "wire_messages")
    cfg = tables.feed_config(spark, small)
    one = aggregate.window_stats(decode.valid(decode.judge_messages(log.coalesce(1), cfg)))
    many = aggregate.window_stats(decode.valid(decode.judge_messages(log.repartition(7, "body"), cfg)))
    cols = ["sender_no", "sensor_type", "window_start", "n", "max_value", "min_value"]
    assert one.select(*cols).exceptAll(many.select(*cols)).count() == 0
    assert many.select(*cols).exceptAll(one.select(*cols)).count() == 0
