"""Kept versions, the replayed log, retention and producer checks, against plain Python."""

import datetime as dt
import json
import zoneinfo
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from sensorlake import schemas
from sensorlake.operators import series as series_ops
from sensorlake.plans import history, producers, readings, series, stats
from sensorlake.session import store_dir
from sensorlake.sources import tables
from sensorlake.streaming import runner
from tests import brute

HOUR = dt.timedelta(hours=1)
DAY = dt.timedelta(days=1)


@pytest.fixture(params=["small", "odd"])
def path(request):
    return request.getfixturevalue(request.param)


def close(got, want):
    assert got.keys() == want.keys()
    for key, values in want.items():
        assert got[key] == pytest.approx(values, rel=1e-9, abs=1e-9), key


def test_point_history(spark, path):
    hours = defaultdict(list)
    for r in brute.valid_readings(path):
        if r["lane"] == "ontime":
            hours[r["sender_no"], r["sensor_type"], brute.hour(r["created_timestamp"])].append((brute.hour(r["received_at"]) + HOUR, r["value"]))
    want = {}
    for key, rows in hours.items():
        updates = sorted({known for known, _ in rows})
        for known, until in zip(updates, [*updates[1:], None]):
            values = [v for t, v in rows if t <= known]
            want[(*key, known, until)] = [max(values), min(values), sum(values), sum(values) / len(values), len(values)]

    def versions():
        rows = history.point_history_job(spark, path).collect()
        assert len(rows) == len(want)
        return {tuple(r[:5]): list(r[5:]) for r in rows}

    close(versions(), want)
    close(versions(), want)  # A rerun adds no version.
    assert any(key[4] for key in want)
    latest = {tuple(r[:3]): list(r[3:]) for r in stats.hourly_sensor_stats(spark, path).collect()}
    close({key[:3]: values for key, values in want.items() if key[4] is None}, latest)
    at = sorted(key[3] for key in want)[len(want) // 2]
    stood = {tuple(r[:3]): list(r[3:]) for r in history.point_history_read(spark, path, at).collect()}
    close(stood, {key[:3]: values for key, values in want.items() if key[3] <= at and (key[4] is None or key[4] > at)})


def test_log_replay(spark, path):
    def judged(folder, shift):
        rows = readings.validate_readings(spark, folder).collect()
        return Counter(tuple(v + shift if isinstance(v, dt.datetime) else v for v in r) for r in rows)

    count = tables.read_table(spark, path, "wire_messages").count()
    for _ in range(2):
        assert history.log_replay_job(spark, path).count() == count
    folder = store_dir(spark, path, "replay")
    assert judged(folder, 0 * DAY) == judged(path, 28 * DAY)

    # One file at a time, a stream gets the slices in order of arrival.
    spans = []

    def note(batch, _):
        spans.append(tuple(batch.agg(F.min("received_at"), F.max("received_at")).first()))

    log = runner.log_stream(spark, folder, max_files_per_trigger=1)
    log.writeStream.foreachBatch(note).trigger(availableNow=True).start().awaitTermination()
    assert len(spans) > 1 and spans == sorted(spans)


def test_replay_keeps_local_time_across_a_clock_change(spark, tmp_path):
    # Made up for the test: a reading at 12:00 in Berlin, in winter; 28 days later it is summer there.
    body = json.dumps({"sender_no": 1, "area": "A", "value": 2.5, "created_timestamp": [2025, 3, 10, 12, 0, 0, 0, 69, 0], "event_timestamp": [2025, 3, 10, 12, 0, 0, 0, 69, 0]})
    row = (1, "relay-a", "all_sensors", "ontime.temp", body, dt.datetime(2025, 3, 10, 11, tzinfo=dt.timezone.utc))
    spark.createDataFrame([row], schemas.WIRE_MESSAGES).write.parquet(str(tmp_path / "wire_messages.parquet"))
    spark.createDataFrame([("relay-a", "A", "a", 1, "Europe/Berlin")], schemas.FEED_CONFIG).write.parquet(str(tmp_path / "feed_config.parquet"))
    moved = json.loads(history.log_replay_job(spark, str(tmp_path)).first().body)
    assert moved["created_timestamp"] == [2025, 4, 7, 13, 0, 0, 0, 97, 0]
    check = producers.producer_clock_check(spark, str(tmp_path)).first()
    assert tuple(check) == ("A", dt.date(2025, 3, 10), 1, 60, 1, 60)


def test_series_retention(spark, path):
    points = brute.table(path, "series_points")
    daily = series.daily_from_points(spark, path).collect()
    latest = max(r.day for r in daily)
    old = {(r.sender_no, r.type, r.day): r for r in daily if r.day <= latest - 28 * DAY}
    held = defaultdict(lambda: defaultdict(set))
    for p in points:
        p["timestamp"] = brute.naive(p["timestamp"])
        m = p["metadata"]
        if m and p["collection"][:-3] == m["type"] and p["collection"][-3:] in ("Max", "Min", "Sum", "Avg"):
            held[m["sender_no"], m["type"], p["timestamp"]][p["collection"][-3:]].add(p["value"])
    want, covered = {}, defaultdict(list)
    for p in points:
        m = p["metadata"] or {"sender_no": None, "type": None}
        hour = held.get((m["sender_no"], m["type"], p["timestamp"]), {})
        place = (m["sender_no"], m["type"], (p["timestamp"] - HOUR).date())
        whole = len(hour) == 4 and all(len(v) == 1 for v in hour.values()) and hour["Avg"] != {0.0}
        if whole and place in old and p["collection"][:-3] == m["type"] and p["collection"][-3:] in hour:
            covered[(*place, p["collection"])].append(p["doc_id"])
        else:
            want[p["doc_id"]] = (p["collection"], p["metadata"] and tuple(p["metadata"].values()), p["timestamp"], p["value"], "original")
    for (sender, kind, day, collection), ids in covered.items():
        value = old[sender, kind, day][f"{collection[-3:].lower()}_value"]
        want[min(ids)] = (collection, (sender, kind), dt.datetime.combine(day + DAY, dt.time()), value, "day")
    assert len(covered) == 4 * len(old) > 0

    def found(df):
        rows = df.collect()
        assert len(rows) == len(want)
        return {r.doc_id: (r.collection, r.metadata and tuple(r.metadata), r.timestamp, pytest.approx(r.value, rel=1e-9), r.resolution) for r in rows}

    kept = series.series_retention_job(spark, path)
    assert found(kept) == want
    assert found(series_ops.retain(kept)) == want


def test_producer_clocks(spark, path):
    zones, days = brute.zones(path), defaultdict(Counter)
    for r in brute.valid_readings(path):
        ahead = brute.wall(brute.load_object(r["body"])["event_timestamp"]) - r["received_at"]
        days[r["area"], r["received_at"].date()][(ahead + dt.timedelta(minutes=7.5)) // dt.timedelta(minutes=15) * 15] += 1
    want = set()
    for (area, day), offsets in days.items():
        best = min(offsets, key=lambda q: (-offsets[q], abs(q), q))
        start = dt.datetime.combine(day, dt.time(), dt.timezone.utc)
        configured = start.astimezone(zoneinfo.ZoneInfo(zones.get(area) or "UTC")).utcoffset() // dt.timedelta(minutes=1)
        want.add((area, day, sum(offsets.values()), best, offsets[best], configured))
    assert {tuple(r) for r in producers.producer_clock_check(spark, path).collect()} == want


def json_type(value):
    kinds = {str: "string", bool: "boolean", type(None): "null", list: "array", dict: "object"}
    return kinds.get(type(value), "number")


def test_field_inventory(spark, path):
    want = defaultdict(list)
    for r in brute.table(path, "wire_messages"):
        for field, value in (brute.load_object(r["body"]) or {}).items():
            want[r["feed"], field, json_type(value)].append(brute.naive(r["received_at"]))
    found = {tuple(r[:3]): tuple(r[3:]) for r in producers.payload_field_inventory(spark, path).collect()}
    assert found == {key: (len(times), min(times), max(times)) for key, times in want.items()}


def test_field_inventory_of_odd_bodies(spark, tmp_path):
    bodies = ['{"a": 1, "a": "x", "A": NaN, "a ": {"b": 1, "b": 2}}', "{}", "{'\\u0061': null}", '{"a": 1} {}', "[1]"]
    at = dt.datetime(2025, 3, 1, tzinfo=dt.timezone.utc)
    rows = [(i, "f", "x", "", body, at) for i, body in enumerate(bodies)]
    spark.createDataFrame(rows, schemas.WIRE_MESSAGES).write.parquet(str(tmp_path / "wire_messages.parquet"))
    found = {tuple(r[1:4]) for r in producers.payload_field_inventory(spark, str(tmp_path)).collect()}
    assert found == {("a", "string", 1), ("A", "number", 1), ("a ", "object", 1), ("a", "null", 1)}
