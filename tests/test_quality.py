"""Quality reports over the judged log, against the rules applied row by row."""

import collections
import functools
import math

from pyspark.sql import functions as F

from sensorlake.plans import approx, quality
from tests import brute


@functools.lru_cache(maxsize=None)
def _judged(folder):
    return brute.judged_log(folder)


def test_reconciliation_balances(spark, small):
    rows = _judged(small)
    got = {r.feed: r for r in quality.lane_reconciliation(spark, small).collect()}
    per_feed = collections.Counter(r["feed"] for r in rows)
    assert {f: r.n_rows for f, r in got.items()} == dict(per_feed)
    assert all(r.balanced for r in got.values())


def test_reject_summary(spark, small):
    rows = [r for r in _judged(small) if r["reject_reason"]]
    want = collections.defaultdict(list)
    for r in rows:
        want[(r["feed"], r["received_at"].date(), r["reject_reason"])].append(r["log_offset"])
    got = {(r.feed, r.day, r.reject_reason): (r.n_rows, r.first_offset) for r in quality.reject_summary(spark, small).collect()}
    assert got == {k: (len(v), min(v)) for k, v in want.items()}


def test_feed_health(spark, small):
    rows = _judged(small)
    got = {(r.feed, r.hour_start): r for r in quality.feed_health(spark, small).collect()}
    groups = collections.defaultdict(list)
    for r in rows:
        groups[(r["feed"], brute.hour(r["received_at"]))].append(r)
    assert set(got) == set(groups)
    for k, rs in groups.items():
        lags = [int((r["received_at"] - r["event_timestamp"]).total_seconds()) for r in rs if r["reject_reason"] is None]
        g = got[k]
        assert g.n_rows == len(rs)
        assert g.n_repeated == len(rs) - len({r["log_offset"] for r in rs})
        assert g.max_lag_s == (max(lags) if lags else None)


def test_late_delay_profile(spark, small):
    late = [r for r in _judged(small) if r["lane"] == "late"]
    groups = collections.defaultdict(list)
    for r in late:
        groups[(r["area"], r["sensor_type"])].append(int((r["event_timestamp"] - r["created_timestamp"]).total_seconds()))
    got = {(r.area, r.sensor_type): r for r in quality.late_delay_profile(spark, small).collect()}
    assert set(got) == set(groups)
    for k, d in groups.items():
        d.sort()
        g = got[k]
        assert (g.n, g.n_zero, g.min_delay_s, g.max_delay_s) == (len(d), d.count(0), d[0], d[-1])
        assert g.median_delay_s == d[math.ceil(len(d) / 2) - 1]
        assert math.isclose(g.mean_delay_s, sum(d) / len(d))


def test_preview(spark, small):
    late = sorted((r for r in _judged(small) if r["lane"] == "late"), key=lambda r: r["log_offset"])
    groups = collections.defaultdict(list)
    for r in late:
        groups[brute.hour(r["received_at"])].append(r["log_offset"])
    got = collections.defaultdict(list)
    for r in quality.preview(spark, small, n=3).orderBy("batch_start", "position").collect():
        got[r.batch_start].append(r.log_offset)
    assert dict(got) == {k: v[:3] for k, v in groups.items()}


def test_ingest_quarantine(spark, small):
    rows = _judged(small)
    first = quality.ingest_quarantine_job(spark, small).count()
    assert first == sum(1 for r in rows if r["reject_reason"])
    assert quality.ingest_quarantine_job(spark, small).count() == first


def test_approximate_summaries(spark, small):
    rows = [r for r in _judged(small) if r["reject_reason"] is None]
    distinct = collections.defaultdict(set)
    for r in rows:
        distinct[(r["area"], r["created_timestamp"].date())].add((r["sender_no"], r["sensor_type"]))
    for r in approx.approx_distinct_senders(spark, small).collect():
        exact = len(distinct[(r.area, r.day)])
        assert abs(r.est_sensors - exact) <= 0.05 * exact
    vals = collections.defaultdict(list)
    for r in rows:
        if r["lane"] == "ontime":
            vals[(r["sensor_type"], r["created_timestamp"].date())].append(r["value"])
    for r in approx.approx_value_quantiles(spark, small).collect():
        v = sorted(vals[(r.sensor_type, r.day)])
        assert r.n == len(v)
        for q, est in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            lo, hi = v.index(est) + 1, len(v) - v[::-1].index(est)
            assert lo - 0.01 * len(v) - 1 <= q * len(v) <= hi + 0.01 * len(v) + 1
    top = approx.approx_top_senders(spark, small).collect()
    counts = collections.defaultdict(collections.Counter)
    for r in rows:
        counts[r["received_at"].date()][(r["area"], r["sender_no"], r["sensor_type"])] += 1
    for r in top:
        assert r.est_rows == counts[r.day][(r.area, r.sender_no, r.sensor_type)]
    assert max(r.rank for r in top) <= 10
    lag = approx.approx_transit_lag(spark, small)
    assert lag.agg(F.sum("n")).first()[0] == len(rows)


def test_hourly_lateness_share(spark, small):
    lanes = collections.defaultdict(list)
    for r in _judged(small):
        if r["reject_reason"] is None:
            lanes[r["area"], r["sensor_type"], brute.hour(r["received_at"])].append(r["lane"] == "late")
    want = {(*key, len(late), sum(late), sum(late) / len(late)) for key, late in lanes.items()}
    assert {tuple(r) for r in quality.hourly_lateness_share(spark, small).collect()} == want
