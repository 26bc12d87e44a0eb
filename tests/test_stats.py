"""Hourly and daily statistics against plain-Python aggregation, and their laws."""

import collections
import datetime as dt
import functools
import math

import pytest
from pyspark.sql import functions as F

from sensorlake import schemas
from sensorlake.plans import jobs, stats
from sensorlake.session import store_dir
from sensorlake.sources import store
from tests import brute


@functools.lru_cache(maxsize=None)
def _valid(folder):
    return brute.valid_readings(folder)


def _hourly_expected(rows, keys):
    groups = collections.defaultdict(list)
    for r in rows:
        groups[tuple(r[k] for k in keys) + (brute.hour(r["created_timestamp"]),)].append(r["value"])
    return {k: (max(v), min(v), math.fsum(v), len(v)) for k, v in groups.items()}


def _close(a, b):
    return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)


@pytest.mark.parametrize("folder", ["small", "odd"])
def test_hourly_sensor_stats(spark, request, folder):
    path = request.getfixturevalue(folder)
    want = _hourly_expected([r for r in _valid(path) if r["lane"] == "ontime"], ["sender_no", "sensor_type"])
    got = stats.hourly_sensor_stats(spark, path).collect()
    assert len(got) == len(want)
    for r in got:
        mx, mn, sm, n = want[(r.sender_no, r.sensor_type, r.window_start)]
        assert (r.max_value, r.min_value, r.n) == (mx, mn, n)
        assert _close(r.sum_value, sm) and _close(r.avg_value, sm / n)


def test_single_stat_queries_agree(spark, small):
    full = stats.hourly_sensor_stats(spark, small)
    keys = ["sender_no", "sensor_type", "window_start"]
    for fn, col in [(stats.sensor_max, "max_value"), (stats.sensor_min, "min_value"), (stats.sensor_sum, "sum_value"),
                    (stats.sensor_count, "n"), (stats.sensor_avg, "avg_value")]:
        one = fn(spark, small)
        assert one.columns == [*keys, col]
        assert one.exceptAll(full.select(*keys, col)).count() == 0


def test_area_stats_merge_back(spark, small):
    area = stats.area_hourly_stats(spark, small)
    merged = area.groupBy("sender_no", "sensor_type", "window_start").agg(
        F.max("max_value").alias("max_value"), F.min("min_value").alias("min_value"), F.sum("n").alias("n")
    )
    full = stats.hourly_sensor_stats(spark, small).select("sender_no", "sensor_type", "window_start", "max_value", "min_value", "n")
    assert merged.exceptAll(full).count() == 0 and full.exceptAll(merged).count() == 0


def test_type_hourly_stats(spark, small):
    rows = [r for r in _valid(small) if r["lane"] == "ontime"]
    senders = collections.defaultdict(set)
    for r in rows:
        senders[(r["area"], r["sensor_type"], brute.hour(r["created_timestamp"]))].add(r["sender_no"])
    got = stats.type_hourly_stats(spark, small).collect()
    assert len(got) == len(senders)
    for r in got:
        assert r.n_senders == len(senders[(r.area, r.sensor_type, r.window_start)])


def test_exactly_once_and_late_inclusive(spark, small):
    rows = _valid(small)
    first = {}
    for r in sorted(rows, key=lambda r: r["log_offset"]):
        first.setdefault((r["routing_key"], r["body"]), r)
    want = _hourly_expected([r for r in first.values() if r["lane"] == "ontime"], ["sender_no", "sensor_type"])
    got = stats.exactly_once_hourly_stats(spark, small).collect()
    assert {(r.sender_no, r.sensor_type, r.window_start): r.n for r in got} == {k: v[3] for k, v in want.items()}
    incl = stats.late_inclusive_stats(spark, small)
    ontime_only = incl.where("n_late = 0").drop("n_late")
    full = stats.hourly_sensor_stats(spark, small)
    joined = ontime_only.alias("a").join(full.alias("b"), ["sender_no", "sensor_type", "window_start"])
    assert joined.count() == ontime_only.count()
    assert joined.where("a.n != b.n or a.max_value != b.max_value").count() == 0
    assert incl.agg(F.sum("n_late")).first()[0] == sum(1 for r in rows if r["lane"] == "late")


def test_daily_rollup_equals_direct(spark, small):
    daily = jobs.daily_rollup_job(spark, small)
    rows = [r for r in _valid(small) if r["lane"] == "ontime"]
    groups = collections.defaultdict(list)
    for r in rows:
        groups[(r["sender_no"], r["sensor_type"], r["created_timestamp"].date())].append(r["value"])
    got = daily.collect()
    assert len(got) == len(groups)
    for r in got:
        v = groups[(r.sender_no, r.sensor_type, r.day)]
        assert r.n == len(v) and r.max_value == max(v) and _close(r.avg_value, math.fsum(v) / len(v))
    again = jobs.daily_rollup_job(spark, small)
    assert again.count() == len(got)


def test_sliding_windows_on_the_hour(spark, small):
    sliding = stats.sliding_window_stats(spark, small)
    on_hour = sliding.where(F.minute("window_start") == 0).drop("window_end")
    full = stats.hourly_sensor_stats(spark, small)
    assert on_hour.select("sender_no", "sensor_type", "window_start", "n").exceptAll(
        full.select("sender_no", "sensor_type", "window_start", "n")).count() == 0
    assert sliding.agg(F.sum("n")).first()[0] == 4 * full.agg(F.sum("n")).first()[0]


def test_to_points_and_gap_fill(spark, small):
    full = stats.hourly_sensor_stats(spark, small)
    points = stats.to_points(spark, small)
    assert points.count() == 4 * full.count()
    first = full.orderBy("sender_no", "sensor_type", "window_start").first()
    p = points.where(
        (F.col("collection") == first.sensor_type + "Max") & (F.col("metadata.sender_no") == first.sender_no)
    ).orderBy("timestamp").first()
    assert (p.timestamp - first.window_start).total_seconds() == 3600 and p.value == first.max_value
    filled = stats.hourly_gap_fill(spark, small)
    assert filled.where(~F.col("filled")).count() == full.count()
    spans = full.groupBy("sender_no", "sensor_type").agg(
        ((F.unix_seconds(F.max("window_start")) - F.unix_seconds(F.min("window_start"))) / 3600 + 1).alias("h")
    )
    assert filled.count() == spans.agg(F.sum("h")).first()[0]


def test_gap_fill_interpolates(spark):
    import datetime as dt

    # Made-up hourly averages with a two-hour gap.
    rows = [(1, "temp", dt.datetime(2025, 1, 1, 0), 10.0), (1, "temp", dt.datetime(2025, 1, 1, 3), 40.0)]
    hourly = spark.createDataFrame(rows, "sender_no int, sensor_type string, window_start timestamp, avg_value double")
    from sensorlake.operators import gaps

    got = [(r.avg_value, r.filled) for r in gaps.interpolate_hours(hourly).orderBy("window_start").collect()]
    assert got == [(10.0, False), (20.0, True), (30.0, True), (40.0, False)]


def test_arrival_batches(spark, small):
    rows = [r for r in _valid(small) if r["lane"] == "ontime"]
    groups = collections.Counter()
    for r in rows:
        groups[(brute.hour(r["received_at"]), r["sender_no"], r["sensor_type"])] += 1
    got = stats.arrival_batch_job(spark, small).collect()
    assert {((r.batch_end - __import__("datetime").timedelta(hours=1)), r.sender_no, r.sensor_type): r.n for r in got} == dict(groups)


def test_backfill_repairs_only_its_range(spark, small, tmp_path):
    """Points that are no longer valid go, those of other days stay as they were."""
    source = str(tmp_path)
    log = spark.read.parquet(f"{small}/wire_messages.parquet")
    spark.read.parquet(f"{small}/feed_config.parquet").write.parquet(f"{source}/feed_config.parquet")
    log.write.parquet(f"{source}/wire_messages.parquet")
    key = ["collection", "metadata", "timestamp", "value"]

    def day(r):
        return (r.timestamp - dt.timedelta(hours=1)).date()

    before = jobs.series_backfill_job(spark, source).select(key).collect()
    days = sorted({day(r) for r in before})
    log.where("routing_key <> 'ontime.temp'").write.mode("overwrite").parquet(f"{source}/wire_messages.parquet")
    spark.catalog.refreshByPath(source)
    want = {tuple(r) for r in stats.to_points(spark, source).select(key).collect() if day(r) == days[1]}
    assert len(want) < sum(day(r) == days[1] for r in before)
    for _ in range(2):
        got = jobs.series_backfill_job(spark, source, days[1], days[1]).collect()
        assert len(got) == len(want)
        assert {tuple(r)[:3] for r in got} == {r[:3] for r in want}
    path = store_dir(spark, source, "points")
    stored = store.read(spark, path, schema=jobs.POINTS_SCHEMA).where("timestamp is not null").select(key).collect()
    assert {tuple(r) for r in stored if day(r) != days[1]} == {tuple(r) for r in before if day(r) != days[1]}


def test_late_readings_restate_stored_hours(spark, tmp_path):
    """Only hours with late readings change; the second run finds nothing to do."""
    source = str(tmp_path)
    # Readings made up for this test.
    clock = "[2025,2,{day},9,{minute},0,0,34,0]"

    def message(offset, lane, day, value):
        at = clock.format(day=day, minute=offset)
        body = f'{{"sender_no":1,"area":"A","value":{value},"created_timestamp":{at},"event_timestamp":{at}}}'
        return offset, "feed", "all_sensors", f"{lane}.temp", body, dt.datetime(2025, 2, day, 10)

    log = [message(0, "ontime", 3, 20.0), message(1, "ontime", 3, 22.0), message(2, "late", 3, 27.0), message(3, "ontime", 4, 21.0), message(4, "late", 5, 19.0)]
    spark.createDataFrame(log, schemas.WIRE_MESSAGES).write.parquet(f"{source}/wire_messages.parquet")
    spark.createDataFrame([], schemas.FEED_CONFIG).write.parquet(f"{source}/feed_config.parquet")
    for _ in range(2):
        got = {r.window_start.day: tuple(r)[3:] for r in jobs.late_inclusive_hourly_stats(spark, source).collect()}
        assert got == {3: (27.0, 20.0, 69.0, 23.0, 3, 1), 4: (21.0, 21.0, 21.0, 21.0, 1, 0), 5: (19.0, 19.0, 19.0, 19.0, 1, 1)}
