"""Incidents, peers, queue lag and the unified series against plain Python."""

import datetime as dt
import random
import statistics
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from sensorlake import config
from sensorlake.operators.incidents import incidents
from sensorlake.plans import faults, feeds, series, stats
from tests import brute

KEYS = ("area", "sender_no", "sensor_type")


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def scan(readings, bad):
    """Incidents of readings (keys, time, offset, value), found in one pass over each sensor."""
    by_sensor, found = defaultdict(set), []
    for *keys, time, offset, value in readings:
        by_sensor[tuple(keys)].add((time, offset, value))
    for keys, own in by_sensor.items():
        run = []
        for time, offset, value in [*sorted(own), (None, None, None)]:
            if time is not None and bad(keys, value):
                run.append((time, offset, value))
            elif run:
                values = [v for _, _, v in run]
                found.append((run[0][1], *keys, run[0][0], run[-1][0], time, len(run), min(values), max(values)))
                run = []
    return sorted(found, key=repr)


def outside(keys, value):
    low, high = config.EXPECTED_RANGES[keys[2]]
    return not low <= value <= high


@pytest.mark.parametrize("folder", ["small", "odd"])
def test_incidents_of_the_log(spark, request, folder):
    path = request.getfixturevalue(folder)
    readings = [(*(r[k] for k in KEYS), r["created_timestamp"], r["log_offset"], r["value"]) for r in brute.valid_readings(path)]
    want = scan(readings, outside)
    assert want and rows(faults.sensor_incident_job(spark, path)) == want


def test_copies_of_readings_at_the_ends_of_incidents(spark):
    at = dt.datetime(2025, 2, 3, 9)
    values = [1.0, 1.0, 9.0, 9.0, 8.0, 8.0, 2.0, 2.0, 9.5, 9.5]
    # Every reading comes twice; the last incident starts the next hour and stays open.
    made = [("A", 1, "temp", at + dt.timedelta(minutes=15 * (i // 2)), i // 2, v) for i, v in enumerate(values)]
    df = spark.createDataFrame(made, "area string, sender_no int, sensor_type string, created_timestamp timestamp, log_offset long, value double")
    assert rows(incidents(df, KEYS, F.col("value") > 5)) == scan(made, lambda _, v: v > 5)


def test_incidents_across_hours_and_runs(spark):
    draw = random.Random(4)
    start = dt.datetime(2025, 2, 3)
    made = []
    for offset in range(600):
        sensor = draw.choice([0, 0, 1, 2])
        # Long spells of bad values, with hours that have no reading or no good one.
        time = start + dt.timedelta(minutes=draw.choice([7, 60, 61, 300]) * draw.randrange(40))
        made.append(("A", sensor, "x", time, offset, float(sensor == 2 or draw.random() < 0.7)))
    made += made[:50]
    schema = "area string, sender_no int, sensor_type string, created_timestamp timestamp, log_offset long, value double"
    for part in (made[:200], made[:400], made):
        found = incidents(spark.createDataFrame(part, schema).repartition(3), KEYS, F.col("value") > 0)
        assert rows(found) == scan(part, lambda _, value: value > 0)


@pytest.mark.parametrize("folder", ["small", "odd"])
def test_peers(spark, request, folder):
    path = request.getfixturevalue(folder)
    values = defaultdict(list)
    for r in brute.valid_readings(path):
        if r["lane"] == "ontime":
            values[*(r[k] for k in KEYS), r["created_timestamp"].date()].append(r["value"])
    groups = defaultdict(list)
    for (area, _, kind, day), v in values.items():
        groups[area, kind, day].append(sum(v) / len(v))
    got = {tuple(r)[:4]: tuple(r)[4:] for r in faults.sensor_peer_comparison(spark, path).collect()}
    assert got.keys() == values.keys()
    assert len({len(g) % 2 for g in groups.values()}) == 2
    for (area, sender, kind, day), v in values.items():
        peers = groups[area, kind, day]
        assert got[area, sender, kind, day] == pytest.approx((sum(v) / len(v), statistics.median(peers), len(peers)))


@pytest.mark.parametrize("folder", ["small", "odd"])
def test_queue_lag(spark, request, folder):
    path = request.getfixturevalue(folder)
    delivered = Counter((r.queue, r.hour_start) for r in feeds.queue_hourly_depth(spark, path).collect() for _ in range(r.n))
    relayed = Counter((f["queue"], brute.hour(f["delivered_at"])) for f in brute.table(path, "relay_frames") if not f["redelivered"])
    want, lag = [], Counter()
    for queue, hour in sorted(delivered.keys() | relayed.keys()):
        d, r = delivered[queue, hour], relayed[queue, hour]
        lag[queue] += d - r
        want.append((queue, hour, d, r, lag[queue]))
    assert rows(feeds.queue_consumer_lag(spark, path)) == sorted(want, key=repr)


def test_unified_series(spark, odd):
    path = odd
    place = lambda r: (r.collection, r.metadata.sender_no, r.metadata.type, r.timestamp)
    want = {}
    for p in sorted(brute.table(path, "series_points"), key=lambda p: p["doc_id"]):
        m = p["metadata"] or {}
        if m.get("type") in config.SENSOR_TYPES and m["sender_no"] is not None and p["collection"] in {m["type"] + s for s in ("Max", "Min", "Sum", "Avg")}:
            want[p["collection"], m["sender_no"], m["type"], brute.naive(p["timestamp"])] = (p["value"], "stored")
    want |= {place(r): (pytest.approx(r.value), "log") for r in stats.to_points(spark, path).collect()}
    for _ in range(2):
        got = series.unified_series_job(spark, path).collect()
        assert {place(r): (r.value, r.origin) for r in got} == want and len(got) == len(want)
    times = sorted(k[3] for k in want if k[:3] == ("tempAvg", 0, "temp"))
    low, high = times[len(times) // 4], times[-len(times) // 4]
    panel = series.unified_series_read(spark, path, start=low.replace(tzinfo=dt.timezone.utc), end=high.replace(tzinfo=dt.timezone.utc)).collect()
    assert [r.timestamp for r in panel] == [t for t in times if low <= t < high]
