"""Stored series: consistency, compaction, daily rollups and dashboard reads."""

import datetime as dt

from pyspark.sql import functions as F

from sensorlake import schemas
from sensorlake.operators import series
from sensorlake.plans import series as series_plans
from tests import brute

T0 = dt.datetime(2025, 1, 1, 11, 0)


def _points(spark, rows):
    # Made-up stored points: (doc_id, collection, sender_no or None, type, timestamp, value).
    data = [(d, c, None if s is None else (s, t), ts, v) for d, c, s, t, ts, v in rows]
    return spark.createDataFrame(data, schemas.SERIES_POINTS)


def _hour(spark, sender, values, ts=T0, typ="temp"):
    return [(f"{sender}{k}{ts.hour}{i}", f"{typ}{k}", sender, typ, ts, v) for i, (k, v) in enumerate(values.items())]


def test_consistency_statuses(spark):
    rows = []
    rows += _hour(spark, 1, {"Max": 3.0, "Min": 1.0, "Sum": 6.0, "Avg": 2.0})
    rows += _hour(spark, 2, {"Max": 3.0, "Min": 1.0, "Sum": 6.0})
    rows += _hour(spark, 3, {"Max": 3.0, "Min": 1.0, "Sum": 6.0, "Avg": 2.0}) + [("x3", "tempMax", 3, "temp", T0, 4.0)]
    rows += _hour(spark, 4, {"Max": 1.0, "Min": 3.0, "Sum": 6.0, "Avg": 2.0})
    rows += _hour(spark, 5, {"Max": 3.0, "Min": 1.0, "Sum": 6.0, "Avg": 2.0}) + [("y5", "tempAvg", 5, "temp", T0, 2.0)]
    rows += [("raw", "rawPoints", 1, "temperature", T0, 9.0), ("nul", "tempMax", None, None, T0, 1.0)]
    got = {r.sender_no: (r.status, r.n_points) for r in series.consistency(_points(spark, rows)).collect()}
    assert got == {1: ("ok", 4), 2: ("missing", 3), 3: ("conflict", 5), 4: ("disorder", 4), 5: ("ok", 4)}


def test_daily_from_points(spark):
    rows = _hour(spark, 1, {"Max": 3.0, "Min": 1.0, "Sum": 6.0, "Avg": 2.0}, ts=dt.datetime(2025, 1, 2, 0, 0))
    rows += _hour(spark, 1, {"Max": 5.0, "Min": 0.5, "Sum": 10.0, "Avg": 2.5}, ts=dt.datetime(2025, 1, 1, 23, 0))
    rows += _hour(spark, 1, {"Max": 9.0, "Min": 0.0, "Sum": 0.0, "Avg": 0.0}, ts=dt.datetime(2025, 1, 1, 22, 0))
    rows += _hour(spark, 1, {"Max": 9.0, "Min": 0.0, "Sum": 5.0, "Avg": 5.0}, ts=dt.datetime(2025, 1, 2, 1, 0))
    out = series.daily_from_points(_points(spark, rows)).orderBy("day").collect()
    assert [(r.day, r.n, r.hours, r.sum_value, r.max_value) for r in out] == [
        (dt.date(2025, 1, 1), 7, 2, 16.0, 5.0),
        (dt.date(2025, 1, 2), 1, 1, 5.0, 9.0),
    ]
    assert out[0].avg_value == 16.0 / 7


def test_compaction(spark, small):
    out = series_plans.series_point_dedup(spark, small)
    stored = brute.table(small, "series_points")
    keys = {}
    for p in stored:
        k = (p["collection"], None if p["metadata"] is None else tuple(p["metadata"].values()), brute.naive(p["timestamp"]), p["value"])
        keys[k] = min(keys.get(k, p["doc_id"]), p["doc_id"])
    assert sorted(r.doc_id for r in out.collect()) == sorted(keys.values())
    assert series_plans.series_point_dedup(spark, small).count() == len(keys)


def test_dashboard_read(spark, small):
    got = series_plans.dashboard_series_read(spark, small).collect()
    want = sorted(
        (brute.naive(p["timestamp"]), p["doc_id"])
        for p in brute.table(small, "series_points")
        if p["collection"] == "tempAvg" and p["metadata"] and p["metadata"]["sender_no"] == 0 and p["metadata"]["type"] == "temp"
    )
    assert [(r.timestamp, r.doc_id) for r in got] == want
    plan = series_plans.dashboard_series_read(spark, small)._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters" in plan and "collection" in plan


def test_stored_consistency_covers_all_hours(spark, small):
    out = series_plans.stored_point_consistency(spark, small)
    assert out.where(F.col("status").isin("ok", "missing", "conflict", "disorder")).count() == out.count()
