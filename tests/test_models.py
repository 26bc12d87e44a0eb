"""Models: held-out forecast accuracy, anomaly scores, drop counts and clusters."""

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from sensorlake.operators import models, watermark
from sensorlake.plans import models as model_plans


def test_forecast_beats_flat_level_on_held_out_day(spark):
    # Made-up hourly series with a daily cycle per type and a level per sensor.
    rng = np.random.default_rng(3)
    rows = []
    start = dt.datetime(2025, 1, 1)
    for sender, level in enumerate([10.0, 20.0, 30.0]):
        for h in range(24 * 9):
            ts = start + dt.timedelta(hours=h)
            cycle = 5.0 * np.sin(2 * np.pi * ts.hour / 24)
            rows.append((sender, "temp", ts, float(level + cycle + rng.normal(0, 0.5))))
    hourly = spark.createDataFrame(rows, "sender_no int, sensor_type string, window_start timestamp, avg_value double")
    train = hourly.where(F.col("window_start") < F.lit(dt.datetime(2025, 1, 9)))
    held = {(r.sender_no, r.window_start): r.avg_value for r in hourly.where(F.col("window_start") >= F.lit(dt.datetime(2025, 1, 9))).collect()}
    fc = models.hourly_forecast(train).collect()
    assert len(fc) == 3 * 24
    err = np.mean([abs(r.forecast_avg - held[(r.sender_no, r.window_start)]) for r in fc])
    flat = np.mean([abs(r.level - held[(r.sender_no, r.window_start)]) for r in fc])
    assert err < 0.5 * flat


def test_anomaly_scores(spark, small):
    out = model_plans.reading_anomaly_model(spark, small)
    readings = model_plans.ontime_readings(spark, small)
    last_day = max(r.received_at for r in readings.select("received_at").collect()).date()
    new = readings.where(F.to_date("received_at") == F.lit(last_day)).count()
    assert 0 < out.count() == new < readings.count()
    flagged = out.where("is_anomaly").collect()
    assert all(r.score is None or r.score > 3.0 for r in flagged)


def test_watermark_drops(spark):
    # Four arrival hours; the last holds a reading measured far behind the others.
    rows = [
        (dt.datetime(2025, 1, 1, 0, 10), dt.datetime(2025, 1, 1, 0, 10)),
        (dt.datetime(2025, 1, 1, 5, 10), dt.datetime(2025, 1, 1, 5, 10)),
        (dt.datetime(2025, 1, 1, 6, 10), dt.datetime(2025, 1, 1, 6, 10)),
        (dt.datetime(2025, 1, 1, 7, 10), dt.datetime(2025, 1, 1, 0, 20)),
    ]
    df = spark.createDataFrame(rows, "received_at timestamp, created_timestamp timestamp")
    got = {r.batch_start.hour: r.n_dropped for r in watermark.watermark_drops(df, delay="1 hour").collect()}
    assert got == {0: 0, 5: 0, 6: 0, 7: 1}


def test_profile_clusters(spark, small):
    out = model_plans.sensor_profile_clusters(spark, small, k=3)
    rows = out.collect()
    assert len(rows) == out.select("area", "sender_no", "sensor_type").distinct().count()
    assert all(0 <= r.cluster < 3 and len(r.profile) == 24 for r in rows)


def test_clusters_separate_distinct_shapes(spark):
    # Made-up hourly series: sensors 0-2 peak at noon, sensors 3-5 peak at midnight.
    rows = []
    for sender in range(6):
        for h in range(48):
            ts = dt.datetime(2025, 1, 1) + dt.timedelta(hours=h)
            phase = 12 if sender < 3 else 0
            v = float(10.0 + sender + 5.0 * np.cos(2 * np.pi * (ts.hour - phase) / 24))
            rows.append(("A", sender, "temp", ts, v, v, v, 1))
    hourly = spark.createDataFrame(rows, "area string, sender_no int, sensor_type string, window_start timestamp, max_value double, min_value double, sum_value double, n long")
    got = {r.sender_no: r.cluster for r in models.profile_clusters(hourly, k=2, seed=1).collect()}
    assert got[0] == got[1] == got[2]
    assert got[3] == got[4] == got[5]
    assert got[0] != got[3]


@pytest.mark.parametrize("query", [model_plans.value_forecast, model_plans.sensor_profile_clusters])
def test_results_do_not_decode_the_log_again(spark, small, query):
    """Everything that reads the log's statistics several times reads a stored copy of them."""
    out = query(spark, small)
    assert out.inputFiles() == [] and not out.isEmpty()
